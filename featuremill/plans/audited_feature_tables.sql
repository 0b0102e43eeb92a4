-- Audit of the dated tables after the monthly user and account backfills (DuckDB).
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
)
SELECT 'user_transaction_features' AS table_name, true AS present, count(*) AS row_count,
       count(DISTINCT user_id) AS key_count, min(feature_date) AS first_feature_date, max(feature_date) AS last_feature_date
FROM monthly WHERE user_id IS NOT NULL
UNION ALL
SELECT 'account_transaction_features', true, count(*), count(DISTINCT account_id), min(feature_date), max(feature_date)
FROM monthly_account WHERE account_id IS NOT NULL
UNION ALL
SELECT 'customer_features', false, NULL, NULL, NULL, NULL
