-- Columns of the three dated feature tables as created from the declared views (DuckDB).
WITH s AS (SELECT DISTINCT * FROM feature_specs WHERE view_name IN ('user_transaction_features', 'account_transaction_features', 'customer_features')),
v AS (SELECT view_name, min(join_key) AS join_key, count(*) AS n FROM s GROUP BY view_name)
SELECT view_name AS table_name, CAST(1 AS INTEGER) AS column_position, join_key AS column_name, 'BIGINT' AS data_type,
       false AS nullable, false AS is_partition_column FROM v
UNION ALL
SELECT view_name, CAST(2 AS INTEGER), 'feature_date', 'DATE', false, true FROM v
UNION ALL
SELECT view_name, CAST(feature_position + 2 AS INTEGER), feature_name,
       CASE value_type WHEN 'INT64' THEN 'BIGINT' ELSE value_type END, true, false FROM s
UNION ALL
SELECT view_name, CAST(n + 3 AS INTEGER), 'computed_at', 'TIMESTAMP', false, false FROM v
