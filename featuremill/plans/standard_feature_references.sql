-- The standard feature references resolved against the declared views (DuckDB).
WITH refs(position, view_name, feature_name) AS (VALUES (1, 'user_transaction_features', 'total_transaction_amount'), (2, 'user_transaction_features', 'transaction_count'), (3, 'account_risk_features', 'account_risk_score'), (4, 'customer_features', 'customer_risk_score')),
s AS (SELECT DISTINCT view_name, feature_name, value_type, join_key, ttl_days FROM feature_specs)
SELECT CAST(r.position AS INTEGER) AS position, r.view_name, r.feature_name, s.value_type, s.join_key, s.ttl_days,
       r.feature_name AS output_name
FROM refs r JOIN s USING (view_name, feature_name)
