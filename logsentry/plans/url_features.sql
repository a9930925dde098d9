-- The five URL-path model features of every document.
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, coalesce(url.path, '') AS u FROM waf_events)
SELECT doc_id,
       length(u)::INT AS url_length,
       (length(u) - length(replace(u, '.', '')))::INT AS num_dots,
       (length(u) - length(replace(u, '/', '')))::INT AS num_slashes,
       len(regexp_extract_all(u, '(?i)\.\./|%2e|%2f'))::INT AS num_traversals,
       CASE WHEN suffix(u, '/') THEN 1 ELSE 0 END AS ends_with_slash
FROM d
