-- Each client address's earliest request by (ts, doc_id), with host and referrer user id.
SELECT client_ip, doc_id, ts, host_name, user_id FROM (
  SELECT client.ip AS client_ip, doc_id, ts, host.name[1] AS host_name,
         nullif(regexp_extract(http.request.referrer, 'cid=([^&]+)', 1), '') AS user_id,
         row_number() OVER (PARTITION BY client.ip ORDER BY ts, doc_id) AS rn
  FROM waf_events WHERE client.ip IS NOT NULL AND client.ip <> '')
WHERE rn = 1
