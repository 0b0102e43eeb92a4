-- Per feature date and numeric user feature: rows, NULLs, NaNs, min, max, mean of the rest (DuckDB).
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
)
  SELECT feature_date, 'total_transaction_amount' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE total_transaction_amount IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(total_transaction_amount AS DOUBLE))) AS nan_count,
         min(CAST(total_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(total_transaction_amount AS DOUBLE))) AS min_value,
         max(CAST(total_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(total_transaction_amount AS DOUBLE))) AS max_value,
         avg(CAST(total_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(total_transaction_amount AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'transaction_count' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE transaction_count IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(transaction_count AS DOUBLE))) AS nan_count,
         min(CAST(transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(transaction_count AS DOUBLE))) AS min_value,
         max(CAST(transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(transaction_count AS DOUBLE))) AS max_value,
         avg(CAST(transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(transaction_count AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'avg_transaction_amount' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE avg_transaction_amount IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(avg_transaction_amount AS DOUBLE))) AS nan_count,
         min(CAST(avg_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(avg_transaction_amount AS DOUBLE))) AS min_value,
         max(CAST(avg_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(avg_transaction_amount AS DOUBLE))) AS max_value,
         avg(CAST(avg_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(avg_transaction_amount AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'max_transaction_amount' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE max_transaction_amount IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(max_transaction_amount AS DOUBLE))) AS nan_count,
         min(CAST(max_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(max_transaction_amount AS DOUBLE))) AS min_value,
         max(CAST(max_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(max_transaction_amount AS DOUBLE))) AS max_value,
         avg(CAST(max_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(max_transaction_amount AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'min_transaction_amount' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE min_transaction_amount IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(min_transaction_amount AS DOUBLE))) AS nan_count,
         min(CAST(min_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(min_transaction_amount AS DOUBLE))) AS min_value,
         max(CAST(min_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(min_transaction_amount AS DOUBLE))) AS max_value,
         avg(CAST(min_transaction_amount AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(min_transaction_amount AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'p2p_transaction_count' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE p2p_transaction_count IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(p2p_transaction_count AS DOUBLE))) AS nan_count,
         min(CAST(p2p_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(p2p_transaction_count AS DOUBLE))) AS min_value,
         max(CAST(p2p_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(p2p_transaction_count AS DOUBLE))) AS max_value,
         avg(CAST(p2p_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(p2p_transaction_count AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'zelle_transaction_count' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE zelle_transaction_count IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(zelle_transaction_count AS DOUBLE))) AS nan_count,
         min(CAST(zelle_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(zelle_transaction_count AS DOUBLE))) AS min_value,
         max(CAST(zelle_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(zelle_transaction_count AS DOUBLE))) AS max_value,
         avg(CAST(zelle_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(zelle_transaction_count AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'p2p_transaction_ratio' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE p2p_transaction_ratio IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(p2p_transaction_ratio AS DOUBLE))) AS nan_count,
         min(CAST(p2p_transaction_ratio AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(p2p_transaction_ratio AS DOUBLE))) AS min_value,
         max(CAST(p2p_transaction_ratio AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(p2p_transaction_ratio AS DOUBLE))) AS max_value,
         avg(CAST(p2p_transaction_ratio AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(p2p_transaction_ratio AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'unique_counterparties' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE unique_counterparties IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(unique_counterparties AS DOUBLE))) AS nan_count,
         min(CAST(unique_counterparties AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(unique_counterparties AS DOUBLE))) AS min_value,
         max(CAST(unique_counterparties AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(unique_counterparties AS DOUBLE))) AS max_value,
         avg(CAST(unique_counterparties AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(unique_counterparties AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'unique_countries' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE unique_countries IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(unique_countries AS DOUBLE))) AS nan_count,
         min(CAST(unique_countries AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(unique_countries AS DOUBLE))) AS min_value,
         max(CAST(unique_countries AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(unique_countries AS DOUBLE))) AS max_value,
         avg(CAST(unique_countries AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(unique_countries AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'unique_channels' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE unique_channels IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(unique_channels AS DOUBLE))) AS nan_count,
         min(CAST(unique_channels AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(unique_channels AS DOUBLE))) AS min_value,
         max(CAST(unique_channels AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(unique_channels AS DOUBLE))) AS max_value,
         avg(CAST(unique_channels AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(unique_channels AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'days_since_last_transaction' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE days_since_last_transaction IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(days_since_last_transaction AS DOUBLE))) AS nan_count,
         min(CAST(days_since_last_transaction AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(days_since_last_transaction AS DOUBLE))) AS min_value,
         max(CAST(days_since_last_transaction AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(days_since_last_transaction AS DOUBLE))) AS max_value,
         avg(CAST(days_since_last_transaction AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(days_since_last_transaction AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'transaction_frequency_days' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE transaction_frequency_days IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(transaction_frequency_days AS DOUBLE))) AS nan_count,
         min(CAST(transaction_frequency_days AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(transaction_frequency_days AS DOUBLE))) AS min_value,
         max(CAST(transaction_frequency_days AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(transaction_frequency_days AS DOUBLE))) AS max_value,
         avg(CAST(transaction_frequency_days AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(transaction_frequency_days AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'high_amount_transaction_count' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE high_amount_transaction_count IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(high_amount_transaction_count AS DOUBLE))) AS nan_count,
         min(CAST(high_amount_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(high_amount_transaction_count AS DOUBLE))) AS min_value,
         max(CAST(high_amount_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(high_amount_transaction_count AS DOUBLE))) AS max_value,
         avg(CAST(high_amount_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(high_amount_transaction_count AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
UNION ALL
  SELECT feature_date, 'international_transaction_count' AS feature_name, count(*) AS row_count,
         count(*) FILTER (WHERE international_transaction_count IS NULL) AS null_count,
         count(*) FILTER (WHERE isnan(CAST(international_transaction_count AS DOUBLE))) AS nan_count,
         min(CAST(international_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(international_transaction_count AS DOUBLE))) AS min_value,
         max(CAST(international_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(international_transaction_count AS DOUBLE))) AS max_value,
         avg(CAST(international_transaction_count AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(international_transaction_count AS DOUBLE))) AS mean_value
  FROM monthly GROUP BY feature_date
