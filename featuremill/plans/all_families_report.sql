-- Rows stored and refused per table for all families, window March 2024 (DuckDB).
WITH w AS (SELECT * FROM bank_transactions WHERE transaction_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND transaction_date < TIMESTAMPTZ '2024-03-31 00:00:00+00' + INTERVAL 1 DAY),
customers AS (
  WITH holdings AS (
    SELECT customer_id, count(*) AS total_accounts,
           count(*) FILTER (WHERE account_status = 'ACTIVE') AS active_accounts,
           sum(balance) AS total_balance, avg(balance) AS avg_account_balance, max(balance) AS max_account_balance
    FROM bank_accounts GROUP BY customer_id
  )
  SELECT c.customer_id, DATE '2024-03-01' AS feature_date,
         e.risk_score AS customer_risk_score, e.risk_rating AS customer_risk_rating, e.customer_segment,
         h.total_accounts, h.active_accounts,
         date_diff('day', c.created_date, DATE '2024-04-01') AS customer_age_days,
         h.total_balance, h.avg_account_balance, h.max_account_balance,
         TIMESTAMP '2024-04-01 00:00:00' AS computed_at
  FROM bank_customers c
  LEFT JOIN holdings h ON h.customer_id = c.customer_id
  LEFT JOIN risk_entities e ON e.customer_entity_id = c.customer_id
)
SELECT 'user_transaction_features' AS table_name, DATE '2024-03-01' AS feature_date,
       count(DISTINCT customer_number) AS rows_written,
       CAST(count(*) FILTER (WHERE customer_number IS NULL) > 0 AS BIGINT) AS null_key_rows FROM w
UNION ALL
SELECT 'account_transaction_features', DATE '2024-03-01', count(DISTINCT account_id),
       CAST(count(*) FILTER (WHERE account_id IS NULL) > 0 AS BIGINT) FROM w
UNION ALL
SELECT 'account_balance_features', DATE '2024-04-01', count(account_id), count(*) FILTER (WHERE account_id IS NULL)
FROM bank_accounts
UNION ALL
SELECT 'account_risk_features', DATE '2024-04-01', count(account_id), count(*) FILTER (WHERE account_id IS NULL)
FROM bank_accounts
UNION ALL
SELECT 'customer_features', DATE '2024-03-01', count(customer_id), count(*) FILTER (WHERE customer_id IS NULL)
FROM customers
