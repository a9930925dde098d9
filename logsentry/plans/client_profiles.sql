-- Nine behaviour metrics per client address, host and five-minute window, copies counted once.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM waf_events),
r AS (
  SELECT client.ip AS client_ip,
         unnest(list_distinct(list_filter(host.name, lambda h: h IS NOT NULL))) AS host_name,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS window_start,
         url.path AS url_path, http.request.method AS method, user_agent.original AS user_agent,
         http.request.bytes AS request_bytes, http.response.bytes AS response_bytes,
         waf.response_timetaken AS response_time, waf.server_time AS server_time,
         http.response.status_code AS status_code
  FROM d WHERE client.ip IS NOT NULL AND client.ip <> '')
SELECT client_ip, host_name, window_start,
       count(DISTINCT url_path)::BIGINT AS distinct_urls,
       count(DISTINCT method)::BIGINT AS methods_variety,
       count(DISTINCT user_agent)::BIGINT AS unique_user_agents,
       coalesce(avg(request_bytes), 0.0) AS bytes_avg_request,
       coalesce(avg(response_bytes), 0.0) AS bytes_avg_response,
       coalesce(avg(response_time), 0.0) AS avg_response_time,
       coalesce(avg(server_time), 0.0) AS avg_server_time,
       (count(*) FILTER (WHERE status_code >= 400))::DOUBLE / count(*) AS error_ratio,
       count(*)::BIGINT AS total_requests
FROM r GROUP BY client_ip, host_name, window_start
