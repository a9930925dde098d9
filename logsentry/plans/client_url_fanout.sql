-- Distinct paths per client address, host and five-minute window.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM waf_events),
r AS (
  SELECT client.ip AS client_ip,
         unnest(list_distinct(list_filter(host.name, lambda h: h IS NOT NULL))) AS host_name,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS window_start,
         url.path AS url_path
  FROM d WHERE client.ip IS NOT NULL AND client.ip <> '')
SELECT client_ip, host_name, window_start, count(DISTINCT url_path)::BIGINT AS distinct_urls
FROM r GROUP BY client_ip, host_name, window_start
