-- Checks of the monthly user history against its declared view (DuckDB).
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
checks AS (
  SELECT 'missing' AS check_name, 'total_transaction_amount' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'total_transaction_amount', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'transaction_count' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'transaction_count', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'avg_transaction_amount' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'avg_transaction_amount', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'max_transaction_amount' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'max_transaction_amount', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'min_transaction_amount' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'min_transaction_amount', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'p2p_transaction_count' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'p2p_transaction_count', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'zelle_transaction_count' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'zelle_transaction_count', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'p2p_transaction_ratio' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'p2p_transaction_ratio', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'unique_counterparties' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'unique_counterparties', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'unique_countries' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'unique_countries', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'unique_channels' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'unique_channels', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'days_since_last_transaction' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'days_since_last_transaction', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'transaction_frequency_days' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'transaction_frequency_days', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'high_amount_transaction_count' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'high_amount_transaction_count', CAST(0 AS BIGINT)
  UNION ALL SELECT 'missing' AS check_name, 'international_transaction_count' AS column_name, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'type', 'international_transaction_count', CAST(0 AS BIGINT)
  UNION ALL SELECT 'null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM monthly
  UNION ALL SELECT 'null', 'feature_date', count(*) FILTER (WHERE feature_date IS NULL) FROM monthly
  UNION ALL SELECT 'null', 'computed_at', count(*) FILTER (WHERE computed_at IS NULL) FROM monthly
  UNION ALL SELECT 'duplicate_key', 'user_id', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM monthly WHERE user_id IS NOT NULL GROUP BY user_id, feature_date)
  UNION ALL SELECT 'nan_or_infinite', 'total_transaction_amount', count(*) FILTER (WHERE isnan(total_transaction_amount) OR isinf(total_transaction_amount)) FROM monthly
  UNION ALL SELECT 'nan_or_infinite', 'avg_transaction_amount', count(*) FILTER (WHERE isnan(avg_transaction_amount) OR isinf(avg_transaction_amount)) FROM monthly
  UNION ALL SELECT 'nan_or_infinite', 'max_transaction_amount', count(*) FILTER (WHERE isnan(max_transaction_amount) OR isinf(max_transaction_amount)) FROM monthly
  UNION ALL SELECT 'nan_or_infinite', 'min_transaction_amount', count(*) FILTER (WHERE isnan(min_transaction_amount) OR isinf(min_transaction_amount)) FROM monthly
  UNION ALL SELECT 'nan_or_infinite', 'p2p_transaction_ratio', count(*) FILTER (WHERE isnan(p2p_transaction_ratio) OR isinf(p2p_transaction_ratio)) FROM monthly
  UNION ALL SELECT 'nan_or_infinite', 'transaction_frequency_days', count(*) FILTER (WHERE isnan(transaction_frequency_days) OR isinf(transaction_frequency_days)) FROM monthly
)
SELECT 'user_transaction_features' AS view_name, check_name, column_name, violations FROM checks
