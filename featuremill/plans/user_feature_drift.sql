-- Population stability index of the monthly user features against the month before (DuckDB).
WITH history AS ({{monthly_user_history}}),
v AS (
  SELECT feature_date,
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
  FROM history WHERE user_id IS NOT NULL
),
periods AS (
  SELECT feature_date, lag(feature_date) OVER (ORDER BY feature_date) AS baseline_date
  FROM (SELECT DISTINCT feature_date FROM v) QUALIFY baseline_date IS NOT NULL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY feature_date, feature_name ORDER BY value) AS upto,
         count(*) OVER (PARTITION BY feature_date, feature_name) AS total
  FROM v WHERE value IS NOT NULL
),
edge AS (
  SELECT feature_date, feature_name, k, min(value) AS edge FROM ranked, range(1, 10) r(k)
  WHERE 10 * upto >= k * total GROUP BY feature_date, feature_name, k
),
edges AS (
  SELECT feature_date AS baseline_date, feature_name, list(DISTINCT edge) AS edges FROM edge GROUP BY feature_date, feature_name
),
sides AS (
  SELECT p.feature_date, p.baseline_date, v.feature_name, v.value, 0 AS was, 1 AS now FROM v JOIN periods p USING (feature_date)
  UNION ALL
  SELECT p.feature_date, p.baseline_date, v.feature_name, v.value, 1, 0 FROM v JOIN periods p ON v.feature_date = p.baseline_date
),
bins AS (
  SELECT feature_date, baseline_date, feature_name, sum(was) AS was, sum(now) AS now
  FROM sides LEFT JOIN edges USING (baseline_date, feature_name)
  GROUP BY feature_date, baseline_date, feature_name,
           CASE WHEN value IS NULL THEN -1 ELSE coalesce(len(list_filter(edges, lambda e: e < value)), 0) END
),
shares AS (
  SELECT feature_date, baseline_date, feature_name,
         greatest(was / sum(was) OVER w, 0.0001) AS p, greatest(now / sum(now) OVER w, 0.0001) AS q
  FROM bins WINDOW w AS (PARTITION BY feature_date, feature_name)
)
SELECT feature_date, baseline_date, feature_name, sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY feature_date, baseline_date, feature_name
