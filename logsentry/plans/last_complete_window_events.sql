-- Rows of the 15-minute window that ended last before 00:15: [00:00, 00:15) of 2026-03-11.
SELECT DISTINCT doc_id, ts, '20260311_0000' AS window_label
FROM waf_events
WHERE ts >= TIMESTAMPTZ '2026-03-11 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-11 00:15:00+00'
