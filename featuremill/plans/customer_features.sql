-- Per-customer features stamped 2024-03-01, as of 2024-04-01 (DuckDB).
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
