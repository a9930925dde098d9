-- The signature scored as a classifier on the labelled set: per class, averages and accuracy.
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
w AS (
  SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS c00,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS c01,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS c10,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS c11
  FROM pred),
k AS (
  SELECT *, c00 + c01 + c10 + c11 AS n,
         CASE WHEN c00 + c10 = 0 THEN 0.0 ELSE c00 / (c00 + c10) END AS p0,
         CASE WHEN c00 + c01 = 0 THEN 0.0 ELSE c00 / (c00 + c01) END AS r0,
         CASE WHEN c11 + c01 = 0 THEN 0.0 ELSE c11 / (c11 + c01) END AS p1,
         CASE WHEN c11 + c10 = 0 THEN 0.0 ELSE c11 / (c11 + c10) END AS r1
  FROM w),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            c00 + c01 AS s0, c10 + c11 AS s1
  FROM k)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (c00 + c11) / n END, n::BIGINT FROM f
