-- Newest trailing-window user feature row at or before each spine event, within 30 days (DuckDB).
WITH t AS (
  SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS d FROM bank_transactions
  WHERE transaction_date IS NOT NULL
),
cal AS (
  SELECT CAST(x AS DATE) AS day FROM range(DATE '2024-01-30', DATE '2025-01-01', INTERVAL 1 DAY) r(x)
),
hist AS (
  SELECT customer_number AS user_id, CAST(day + 1 AS DATE) AS feature_date,
         sum(amount) AS total_transaction_amount, count(*) AS transaction_count,
         CAST(count(*) FILTER (WHERE is_p2p_transaction = 1) AS DOUBLE) / count(*) AS p2p_transaction_ratio,
         count(DISTINCT merchant_name) AS unique_counterparties,
         date_diff('day', max(d), CAST(day + 1 AS DATE)) AS days_since_last_transaction
  FROM cal JOIN t ON t.d BETWEEN cal.day - 29 AND cal.day
  WHERE customer_number IS NOT NULL
  GROUP BY customer_number, day
),
spine AS (
  SELECT row_number() OVER () AS sid, row_id, user_id, event_timestamp, label FROM training_spine
),
matched AS (
  SELECT s.*, h.feature_date AS matched_feature_date, h.total_transaction_amount, h.transaction_count,
         h.p2p_transaction_ratio, h.unique_counterparties, h.days_since_last_transaction
  FROM spine s LEFT JOIN hist h
    ON h.user_id = s.user_id
   AND CAST(h.feature_date AS TIMESTAMPTZ) <= s.event_timestamp
   AND CAST(h.feature_date AS TIMESTAMPTZ) >= s.event_timestamp - INTERVAL 30 DAY
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY h.feature_date DESC NULLS LAST) = 1
)
SELECT row_id, user_id, event_timestamp, label, matched_feature_date, total_transaction_amount, transaction_count,
       p2p_transaction_ratio, unique_counterparties, days_since_last_transaction
FROM matched
