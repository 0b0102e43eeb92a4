-- Per-user features over the 30 days ending on each day D of 2024-01-30 .. 2024-12-31,
-- stamped and as of D + 1, by joining a calendar to every transaction in range (DuckDB).
WITH t AS (
  SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS d FROM bank_transactions
  WHERE transaction_date IS NOT NULL
),
cal AS (
  SELECT CAST(x AS DATE) AS day FROM range(DATE '2024-01-30', DATE '2025-01-01', INTERVAL 1 DAY) r(x)
),
w AS (
  SELECT cal.day, t.* FROM cal JOIN t ON t.d BETWEEN cal.day - 29 AND cal.day
)
SELECT customer_number AS user_id, CAST(day + 1 AS DATE) AS feature_date,
       sum(amount) AS total_transaction_amount, count(*) AS transaction_count,
       avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
       min(amount) AS min_transaction_amount,
       count(*) FILTER (WHERE is_p2p_transaction = 1) AS p2p_transaction_count,
       count(*) FILTER (WHERE is_zelle_transaction = 'Y') AS zelle_transaction_count,
       CAST(count(*) FILTER (WHERE is_p2p_transaction = 1) AS DOUBLE) / count(*) AS p2p_transaction_ratio,
       count(DISTINCT merchant_name) AS unique_counterparties,
       count(DISTINCT location_country) AS unique_countries,
       count(DISTINCT channel) AS unique_channels,
       date_diff('day', max(d), CAST(day + 1 AS DATE)) AS days_since_last_transaction,
       CASE WHEN count(*) > 1 THEN CAST(date_diff('day', min(d), max(d)) AS DOUBLE) / (count(*) - 1) ELSE 0.0 END
         AS transaction_frequency_days,
       count(*) FILTER (WHERE amount > 10000.0) AS high_amount_transaction_count,
       count(*) FILTER (WHERE location_country IS NOT NULL AND location_country <> 'US') AS international_transaction_count,
       TIMESTAMP '2025-01-01 00:00:00' AS computed_at
FROM w
GROUP BY customer_number, day
