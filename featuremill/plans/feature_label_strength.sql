-- How well each trailing-window feature alone separates events labelled 1 from the others (DuckDB).
WITH users AS ({{rolling_user_history}}),
accounts AS ({{rolling_account_history}}),
spine AS (SELECT row_number() OVER () AS sid, * FROM training_spine),
u AS (
  SELECT s.sid, h.* FROM spine s JOIN users h ON h.user_id = s.user_id
   AND CAST(h.feature_date AS TIMESTAMPTZ) BETWEEN s.event_timestamp - INTERVAL 30 DAY AND s.event_timestamp
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY h.feature_date DESC) = 1
),
a AS (
  SELECT s.sid, h.* FROM spine s JOIN accounts h ON h.account_id = s.account_id
   AND CAST(h.feature_date AS TIMESTAMPTZ) BETWEEN s.event_timestamp - INTERVAL 30 DAY AND s.event_timestamp
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY h.feature_date DESC) = 1
),
v AS (
  SELECT 'user_transaction_features' AS view_name, label,
         unnest(['total_transaction_amount', 'transaction_count', 'avg_transaction_amount', 'max_transaction_amount',
           'min_transaction_amount', 'p2p_transaction_count', 'zelle_transaction_count',
           'p2p_transaction_ratio', 'unique_counterparties', 'unique_countries', 'unique_channels',
           'days_since_last_transaction', 'transaction_frequency_days', 'high_amount_transaction_count',
           'international_transaction_count']) AS feature_name,
          unnest([round(CAST(total_transaction_amount AS DOUBLE), 6), round(CAST(transaction_count AS DOUBLE), 6),
           round(CAST(avg_transaction_amount AS DOUBLE), 6), round(CAST(max_transaction_amount AS DOUBLE), 6),
           round(CAST(min_transaction_amount AS DOUBLE), 6), round(CAST(p2p_transaction_count AS DOUBLE), 6),
           round(CAST(zelle_transaction_count AS DOUBLE), 6), round(CAST(p2p_transaction_ratio AS DOUBLE), 6),
           round(CAST(unique_counterparties AS DOUBLE), 6), round(CAST(unique_countries AS DOUBLE), 6),
           round(CAST(unique_channels AS DOUBLE), 6), round(CAST(days_since_last_transaction AS DOUBLE), 6),
           round(CAST(transaction_frequency_days AS DOUBLE), 6),
           round(CAST(high_amount_transaction_count AS DOUBLE), 6),
           round(CAST(international_transaction_count AS DOUBLE), 6)]) AS value
  FROM spine LEFT JOIN u USING (sid)
  UNION ALL
  SELECT 'account_transaction_features', label,
         unnest(['account_total_transaction_amount', 'account_transaction_count', 'account_avg_transaction_amount',
           'account_p2p_transaction_count', 'account_zelle_transaction_count',
           'account_debit_transaction_count', 'account_credit_transaction_count',
           'account_high_amount_transaction_count', 'account_international_transaction_count']) AS feature_name,
          unnest([round(CAST(account_total_transaction_amount AS DOUBLE), 6),
           round(CAST(account_transaction_count AS DOUBLE), 6),
           round(CAST(account_avg_transaction_amount AS DOUBLE), 6),
           round(CAST(account_p2p_transaction_count AS DOUBLE), 6),
           round(CAST(account_zelle_transaction_count AS DOUBLE), 6),
           round(CAST(account_debit_transaction_count AS DOUBLE), 6),
           round(CAST(account_credit_transaction_count AS DOUBLE), 6),
           round(CAST(account_high_amount_transaction_count AS DOUBLE), 6),
           round(CAST(account_international_transaction_count AS DOUBLE), 6)]) AS value
  FROM spine LEFT JOIN a USING (sid)
),
counted AS (
  SELECT view_name, feature_name, value, count(*) FILTER (WHERE label = 1) AS fraud, count(*) FILTER (WHERE label <> 1) AS other
  FROM v GROUP BY view_name, feature_name, value
),
ranked AS (
  SELECT *, sum(other) OVER (PARTITION BY feature_name ORDER BY value) - other AS below FROM counted WHERE value IS NOT NULL
)
SELECT view_name, feature_name, CAST(coalesce(sum(r.fraud + r.other), 0) AS BIGINT) AS event_count,
       CAST(coalesce(sum(r.fraud), 0) AS BIGINT) AS fraud_count,
       sum(r.fraud * (r.below + r.other / 2)) / nullif(sum(r.fraud) * sum(r.other), 0) AS auc
FROM (SELECT DISTINCT view_name, feature_name FROM counted) LEFT JOIN ranked r USING (view_name, feature_name)
GROUP BY view_name, feature_name
