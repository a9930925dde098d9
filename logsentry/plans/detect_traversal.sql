-- Previous morning's requests (2026-03-10 00:00 to 10:00) with the traversal signature verdict.
SELECT DISTINCT ON (doc_id)
       doc_id, ts,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS window_start,
       CASE WHEN url IS NULL THEN NULL ELSE coalesce(url.path, '') END AS url_path,
       client.geo.country_iso_code AS country,
       host.name[1] AS host_name,
       client.ip AS client_ip,
       CASE WHEN regexp_matches(coalesce(url.path, ''), '(?i)(?:\.\.|%2e%2e)(?:/|\\|%2f|%5c)|(?:\.\.|%252e%252e)%255c')
            THEN 1 ELSE 0 END AS rule_flag
FROM waf_events
WHERE ts >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-10 10:00:00+00'
