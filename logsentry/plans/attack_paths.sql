-- Distinct paths of confirmed traversal attacks from 2026-03-06 up to 2026-03-11.
SELECT DISTINCT url.path AS url_path
FROM waf_events
WHERE waf.log_type = 'WF' AND waf.attack_description = 'DIRECTORY_TRAVERSAL_BEYOND_ROOT'
  AND ts >= TIMESTAMPTZ '2026-03-06 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-11 00:00:00+00'
  AND url.path IS NOT NULL
