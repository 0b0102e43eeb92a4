-- Per-customer features of every dated snapshot (DuckDB).
WITH holdings AS (
  SELECT snapshot_date, customer_id, count(*) AS total_accounts,
         count(*) FILTER (WHERE account_status = 'ACTIVE') AS active_accounts,
         sum(balance) AS total_balance, avg(balance) AS avg_account_balance, max(balance) AS max_account_balance
  FROM bank_account_snapshots GROUP BY ALL
)
SELECT c.customer_id, c.snapshot_date AS feature_date,
       e.risk_score AS customer_risk_score, e.risk_rating AS customer_risk_rating, e.customer_segment,
       h.total_accounts, h.active_accounts, date_diff('day', c.created_date, c.snapshot_date) AS customer_age_days,
       h.total_balance, h.avg_account_balance, h.max_account_balance,
       TIMESTAMP '2025-01-01 00:00:00' AS computed_at
FROM bank_customer_snapshots c
LEFT JOIN holdings h ON h.customer_id = c.customer_id AND h.snapshot_date = c.snapshot_date
LEFT JOIN risk_entity_snapshots e ON e.customer_entity_id = c.customer_id AND e.snapshot_date = c.snapshot_date
