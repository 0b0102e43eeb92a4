-- Users whose monthly features have changed since they were served at the month's end (DuckDB).
WITH final AS ({{monthly_user_history}}),
landed AS (
  SELECT * FROM bank_transactions
  WHERE ingested_at < timezone('UTC', date_trunc('month', timezone('UTC', transaction_date)) + INTERVAL 1 MONTH)
),
served AS (
  {{monthly_user_history of landed}}
),
v AS (
  SELECT feature_date, user_id,
         unnest(['total_transaction_amount', 'transaction_count', 'avg_transaction_amount', 'max_transaction_amount',
           'min_transaction_amount', 'p2p_transaction_count', 'zelle_transaction_count',
           'p2p_transaction_ratio', 'unique_counterparties', 'unique_countries', 'unique_channels',
           'days_since_last_transaction', 'transaction_frequency_days', 'high_amount_transaction_count',
           'international_transaction_count']) AS feature_name,
          unnest([CAST(total_transaction_amount AS DOUBLE), CAST(transaction_count AS DOUBLE),
           CAST(avg_transaction_amount AS DOUBLE), CAST(max_transaction_amount AS DOUBLE),
           CAST(min_transaction_amount AS DOUBLE), CAST(p2p_transaction_count AS DOUBLE),
           CAST(zelle_transaction_count AS DOUBLE), CAST(p2p_transaction_ratio AS DOUBLE),
           CAST(unique_counterparties AS DOUBLE), CAST(unique_countries AS DOUBLE),
           CAST(unique_channels AS DOUBLE), CAST(days_since_last_transaction AS DOUBLE),
           CAST(transaction_frequency_days AS DOUBLE),
           CAST(high_amount_transaction_count AS DOUBLE),
           CAST(international_transaction_count AS DOUBLE)]) AS value
  FROM final WHERE user_id IS NOT NULL
),
s AS (
  SELECT feature_date, user_id,
         unnest(['total_transaction_amount', 'transaction_count', 'avg_transaction_amount', 'max_transaction_amount',
           'min_transaction_amount', 'p2p_transaction_count', 'zelle_transaction_count',
           'p2p_transaction_ratio', 'unique_counterparties', 'unique_countries', 'unique_channels',
           'days_since_last_transaction', 'transaction_frequency_days', 'high_amount_transaction_count',
           'international_transaction_count']) AS feature_name,
          unnest([CAST(total_transaction_amount AS DOUBLE), CAST(transaction_count AS DOUBLE),
           CAST(avg_transaction_amount AS DOUBLE), CAST(max_transaction_amount AS DOUBLE),
           CAST(min_transaction_amount AS DOUBLE), CAST(p2p_transaction_count AS DOUBLE),
           CAST(zelle_transaction_count AS DOUBLE), CAST(p2p_transaction_ratio AS DOUBLE),
           CAST(unique_counterparties AS DOUBLE), CAST(unique_countries AS DOUBLE),
           CAST(unique_channels AS DOUBLE), CAST(days_since_last_transaction AS DOUBLE),
           CAST(transaction_frequency_days AS DOUBLE),
           CAST(high_amount_transaction_count AS DOUBLE),
           CAST(international_transaction_count AS DOUBLE)]) AS value
  FROM served WHERE user_id IS NOT NULL
)
SELECT v.feature_date, v.feature_name, count(*) AS user_count, count(*) FILTER (WHERE s.user_id IS NULL) AS missing_count,
       count(*) FILTER (WHERE s.user_id IS NOT NULL AND v.value IS DISTINCT FROM s.value
         AND NOT coalesce(isfinite(v.value) AND isfinite(s.value)
                          AND abs(v.value - s.value) <= 1e-9 * greatest(abs(v.value), abs(s.value)), false)) AS changed_count
FROM v LEFT JOIN s USING (feature_date, user_id, feature_name)
GROUP BY v.feature_date, v.feature_name
