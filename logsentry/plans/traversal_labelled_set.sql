-- Five days of confirmed attacks (label 1) and the earliest traffic row per path of the last hour (label 0).
WITH docs AS (
  SELECT DISTINCT ON (doc_id) doc_id, ts, waf.log_type AS log_type, waf.attack_description AS descr,
         CASE WHEN url IS NULL THEN NULL ELSE coalesce(url.path, '') END AS url_path
  FROM waf_events),
attacks AS (
  SELECT doc_id, ts, url_path, 1 AS label FROM docs
  WHERE log_type = 'WF' AND descr = 'DIRECTORY_TRAVERSAL_BEYOND_ROOT'
    AND ts >= TIMESTAMPTZ '2026-03-06 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-11 00:00:00+00'),
benign AS (
  SELECT doc_id, ts, url_path, 0 AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY url_path ORDER BY ts, doc_id) AS rn FROM docs
    WHERE log_type = 'TR' AND ts >= TIMESTAMPTZ '2026-03-10 23:15:00+00' AND ts <= TIMESTAMPTZ '2026-03-11 00:15:00+00')
  WHERE rn = 1)
SELECT * FROM attacks UNION ALL SELECT * FROM benign
