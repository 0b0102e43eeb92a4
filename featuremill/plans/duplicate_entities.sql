-- Keys held by more than one row of the current-state tables (DuckDB).
SELECT 'bank_customers' AS table_name, t.customer_id AS key_value, t.row_count, d.distinct_rows
FROM (SELECT customer_id, count(*) AS row_count FROM bank_customers GROUP BY customer_id HAVING count(*) > 1) t
JOIN (SELECT customer_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bank_customers) GROUP BY customer_id) d
  ON d.customer_id IS NOT DISTINCT FROM t.customer_id
UNION ALL
SELECT 'risk_entities' AS table_name, t.customer_entity_id AS key_value, t.row_count, d.distinct_rows
FROM (SELECT customer_entity_id, count(*) AS row_count FROM risk_entities GROUP BY customer_entity_id HAVING count(*) > 1) t
JOIN (SELECT customer_entity_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM risk_entities) GROUP BY customer_entity_id) d
  ON d.customer_entity_id IS NOT DISTINCT FROM t.customer_entity_id
UNION ALL
SELECT 'bank_accounts' AS table_name, t.account_id AS key_value, t.row_count, d.distinct_rows
FROM (SELECT account_id, count(*) AS row_count FROM bank_accounts GROUP BY account_id HAVING count(*) > 1) t
JOIN (SELECT account_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bank_accounts) GROUP BY account_id) d
  ON d.account_id IS NOT DISTINCT FROM t.account_id
