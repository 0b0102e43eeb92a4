-- User table after appending the March 2024 window's rows to the stored monthly history (DuckDB).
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
march AS (
  SELECT customer_number AS user_id,
         DATE '2024-03-01' AS feature_date,
         sum(amount) AS total_transaction_amount,
         count(*) AS transaction_count,
         avg(amount) AS avg_transaction_amount,
         max(amount) AS max_transaction_amount,
         min(amount) AS min_transaction_amount,
         count(*) FILTER (WHERE is_p2p_transaction = 1) AS p2p_transaction_count,
         count(*) FILTER (WHERE is_zelle_transaction = 'Y') AS zelle_transaction_count,
         CAST(count(*) FILTER (WHERE is_p2p_transaction = 1) AS DOUBLE) / count(*) AS p2p_transaction_ratio,
         count(DISTINCT merchant_name) AS unique_counterparties,
         count(DISTINCT location_country) AS unique_countries,
         count(DISTINCT channel) AS unique_channels,
         date_diff('day', max(CAST(timezone('UTC', transaction_date) AS DATE)), DATE '2024-04-01') AS days_since_last_transaction,
         CASE WHEN count(*) > 1
              THEN CAST(date_diff('day', min(CAST(timezone('UTC', transaction_date) AS DATE)),
                                         max(CAST(timezone('UTC', transaction_date) AS DATE))) AS DOUBLE) / (count(*) - 1)
              ELSE 0.0 END AS transaction_frequency_days,
         count(*) FILTER (WHERE amount > 10000.0) AS high_amount_transaction_count,
         count(*) FILTER (WHERE location_country IS NOT NULL AND location_country <> 'US') AS international_transaction_count,
         TIMESTAMP '2024-04-01 00:00:00' AS computed_at
  FROM bank_transactions
  WHERE transaction_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
    AND transaction_date < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY customer_number
)
SELECT * FROM monthly WHERE user_id IS NOT NULL
UNION ALL
SELECT * FROM march WHERE user_id IS NOT NULL
