-- The stored model with the greatest version: bounds in feature order and its parameter count.
WITH latest AS (SELECT * FROM ae_runs ORDER BY version DESC LIMIT 1),
b AS (SELECT version, list(data_min ORDER BY feature_index) AS data_min, list(data_max ORDER BY feature_index) AS data_max
      FROM (SELECT DISTINCT version, feature, feature_index, data_min, data_max FROM ae_scalers) GROUP BY version),
t AS (SELECT version, sum(len("values"))::INT AS n_parameters
      FROM (SELECT DISTINCT ON (version, name) * FROM ae_tensors) GROUP BY version)
SELECT l.version, l.saved_at, l.ld, l.lr, b.data_min, b.data_max, t.n_parameters
FROM latest l LEFT JOIN b USING (version) LEFT JOIN t USING (version)
