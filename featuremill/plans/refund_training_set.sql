-- Trailing 30-day refunds and transaction count of each spine event's user (DuckDB).
WITH t AS (
  SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS d FROM bank_transactions
  WHERE transaction_date IS NOT NULL AND customer_number IS NOT NULL
),
cal AS (
  SELECT CAST(x AS DATE) AS day FROM range(DATE '2024-01-30', DATE '2025-01-01', INTERVAL 1 DAY) r(x)
),
history AS (
  SELECT customer_number AS user_id, CAST(day + 1 AS DATE) AS feature_date,
         count(*) FILTER (WHERE amount < 0) AS refund_transaction_count,
         sum(amount) FILTER (WHERE amount < 0) AS total_refund_amount, count(*) AS transaction_count
  FROM cal JOIN t ON t.d BETWEEN cal.day - 29 AND cal.day
  GROUP BY customer_number, day
),
spine AS (SELECT row_number() OVER () AS sid, * FROM training_spine),
u AS (
  SELECT s.sid, h.* FROM spine s JOIN history h ON h.user_id = s.user_id
   AND CAST(h.feature_date AS TIMESTAMPTZ) BETWEEN s.event_timestamp - INTERVAL 30 DAY AND s.event_timestamp
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY h.feature_date DESC) = 1
)
SELECT s.row_id, s.user_id, s.event_timestamp, s.label,
       u.refund_transaction_count, u.total_refund_amount, u.transaction_count
FROM spine s LEFT JOIN u USING (sid)
