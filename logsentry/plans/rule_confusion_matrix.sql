-- Signature verdicts against the training labels, all four cells.
WITH docs AS (
  SELECT DISTINCT ON (doc_id) doc_id, ts, waf.log_type AS log_type, waf.attack_description AS descr,
         CASE WHEN url IS NULL THEN NULL ELSE coalesce(url.path, '') END AS url_path
  FROM waf_events),
labelled AS (
  SELECT url_path, 1 AS label FROM docs
  WHERE log_type = 'WF' AND descr = 'DIRECTORY_TRAVERSAL_BEYOND_ROOT'
    AND ts >= TIMESTAMPTZ '2026-03-06 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-11 00:00:00+00'
  UNION ALL
  SELECT url_path, 0 FROM (
    SELECT *, row_number() OVER (PARTITION BY url_path ORDER BY ts, doc_id) AS rn FROM docs
    WHERE log_type = 'TR' AND ts >= TIMESTAMPTZ '2026-03-10 23:15:00+00' AND ts <= TIMESTAMPTZ '2026-03-11 00:15:00+00')
  WHERE rn = 1),
pred AS (
  SELECT label, CASE WHEN regexp_matches(coalesce(url_path, ''),
           '(?i)(?:\.\.|%2e%2e)(?:/|\\|%2f|%5c)|(?:\.\.|%252e%252e)%255c') THEN 1 ELSE 0 END AS prediction
  FROM labelled),
cells AS (SELECT l AS label, p AS prediction FROM (VALUES (0), (1)) a(l), (VALUES (0), (1)) b(p))
SELECT c.label, c.prediction, count(pred.label)::BIGINT AS count
FROM cells c LEFT JOIN pred ON pred.label = c.label AND pred.prediction = c.prediction
GROUP BY c.label, c.prediction
