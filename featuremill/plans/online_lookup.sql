-- Newest user and account feature values for every lookup request, no TTL (DuckDB).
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
us AS (
  SELECT * FROM monthly WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY feature_date DESC) = 1
),
bal AS (
  SELECT * FROM bank_accounts WHERE account_id IS NOT NULL AND open_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY open_date DESC, balance DESC NULLS LAST, account_currency DESC NULLS LAST, account_type DESC NULLS LAST, account_status DESC NULLS LAST, is_joint_account DESC NULLS LAST, is_zelle_enabled DESC NULLS LAST, account_holder_name DESC NULLS LAST, branch_id DESC NULLS LAST, product_identifier DESC NULLS LAST) = 1
),
risk AS (
  SELECT * FROM bank_accounts WHERE account_id IS NOT NULL AND open_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY open_date DESC, account_risk_score DESC NULLS LAST, risk_rating DESC NULLS LAST, entity_id DESC NULLS LAST, customer_account_id DESC NULLS LAST) = 1
)
SELECT r.request_id, r.user_id, r.account_id, us.total_transaction_amount, us.transaction_count,
       us.p2p_transaction_count, bal.balance AS account_balance, risk.account_risk_score
FROM lookup_requests r
LEFT JOIN us ON us.user_id = r.user_id
LEFT JOIN bal ON bal.account_id = r.account_id
LEFT JOIN risk ON risk.account_id = r.account_id
