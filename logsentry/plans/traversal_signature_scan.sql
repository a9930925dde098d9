-- Every document of the history whose path matches the traversal signature.
SELECT DISTINCT ON (doc_id)
       doc_id, ts,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS window_start,
       client.ip AS client_ip, host.name[1] AS host_name, url.path AS url_path, waf.log_type AS log_type
FROM waf_events
WHERE regexp_matches(url.path, '(?i)(?:\.\.|%2e%2e)(?:/|\\|%2f|%5c)|(?:\.\.|%252e%252e)%255c')
