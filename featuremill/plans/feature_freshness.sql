-- Per view: newest event date and keys inside or outside the TTL at 2025-01-15 (DuckDB).
WITH monthly AS (
  WITH t AS (
    SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS d,
           CAST(date_trunc('month', CAST(timezone('UTC', transaction_date) AS DATE)) + INTERVAL 1 MONTH AS DATE) AS fd
    FROM bank_transactions
    WHERE transaction_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  )
  SELECT customer_number AS user_id, fd AS feature_date,
         sum(amount) AS total_transaction_amount, count(*) AS transaction_count,
         avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
         min(amount) AS min_transaction_amount,
         count(*) FILTER (WHERE is_p2p_transaction = 1) AS p2p_transaction_count,
         count(*) FILTER (WHERE is_zelle_transaction = 'Y') AS zelle_transaction_count,
         CAST(count(*) FILTER (WHERE is_p2p_transaction = 1) AS DOUBLE) / count(*) AS p2p_transaction_ratio,
         count(DISTINCT merchant_name) AS unique_counterparties,
         count(DISTINCT location_country) AS unique_countries,
         count(DISTINCT channel) AS unique_channels,
         date_diff('day', max(d), fd) AS days_since_last_transaction,
         CASE WHEN count(*) > 1 THEN CAST(date_diff('day', min(d), max(d)) AS DOUBLE) / (count(*) - 1) ELSE 0.0 END
           AS transaction_frequency_days,
         count(*) FILTER (WHERE amount > 10000.0) AS high_amount_transaction_count,
         count(*) FILTER (WHERE location_country IS NOT NULL AND location_country <> 'US') AS international_transaction_count,
         TIMESTAMP '2025-01-01 00:00:00' AS computed_at
  FROM t
  GROUP BY customer_number, fd
),
monthly_account AS (
  WITH t AS (
    SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', transaction_date) AS DATE)) + INTERVAL 1 MONTH AS DATE) AS fd
    FROM bank_transactions
    WHERE transaction_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  )
  SELECT account_id, fd AS feature_date,
         sum(amount) AS account_total_transaction_amount, count(*) AS account_transaction_count,
         avg(amount) AS account_avg_transaction_amount,
         count(*) FILTER (WHERE is_p2p_transaction = 1) AS account_p2p_transaction_count,
         count(*) FILTER (WHERE is_zelle_transaction = 'Y') AS account_zelle_transaction_count,
         count(*) FILTER (WHERE debit_credit_indicator = 'D') AS account_debit_transaction_count,
         count(*) FILTER (WHERE debit_credit_indicator = 'C') AS account_credit_transaction_count,
         count(*) FILTER (WHERE amount > 10000.0) AS account_high_amount_transaction_count,
         count(*) FILTER (WHERE location_country IS NOT NULL AND location_country <> 'US') AS account_international_transaction_count,
         TIMESTAMP '2025-01-01 00:00:00' AS computed_at
  FROM t
  GROUP BY account_id, fd
),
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
),
ttl AS (SELECT view_name, min(ttl_days) AS ttl_days FROM feature_specs GROUP BY view_name),
ev AS (
  SELECT 'user_transaction_features' AS view_name, user_id AS k, feature_date AS d FROM monthly
  UNION ALL SELECT 'account_transaction_features', account_id, feature_date FROM monthly_account
  UNION ALL SELECT 'customer_features', customer_id, feature_date FROM customers
  UNION ALL SELECT 'account_balance_features', account_id, open_date FROM bank_accounts
  UNION ALL SELECT 'account_risk_features', account_id, open_date FROM bank_accounts
),
per_key AS (
  SELECT view_name, k, max(d) AS newest FROM ev WHERE k IS NOT NULL AND d IS NOT NULL GROUP BY view_name, k
)
SELECT p.view_name, t.ttl_days, max(p.newest) AS newest_event_date,
       count(*) FILTER (WHERE p.newest >= DATE '2025-01-15' - t.ttl_days) AS fresh_keys,
       count(*) FILTER (WHERE p.newest < DATE '2025-01-15' - t.ttl_days) AS stale_keys
FROM per_key p JOIN ttl t USING (view_name)
GROUP BY p.view_name, t.ttl_days
