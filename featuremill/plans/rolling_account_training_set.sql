-- Point-in-time user, account and account-risk features for every spine event, all trailing 30 days (DuckDB).
WITH t AS (
  SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS d FROM bank_transactions
  WHERE transaction_date IS NOT NULL
),
cal AS (
  SELECT CAST(x AS DATE) AS day FROM range(DATE '2024-01-30', DATE '2025-01-01', INTERVAL 1 DAY) r(x)
),
rolling AS (
  SELECT customer_number AS user_id, CAST(day + 1 AS DATE) AS feature_date,
         sum(amount) AS total_transaction_amount, count(*) AS transaction_count,
         count(*) FILTER (WHERE is_p2p_transaction = 1) AS p2p_transaction_count,
         count(*) FILTER (WHERE amount > 10000.0) AS high_amount_transaction_count,
         count(*) FILTER (WHERE location_country IS NOT NULL AND location_country <> 'US') AS international_transaction_count
  FROM cal JOIN t ON t.d BETWEEN cal.day - 29 AND cal.day
  WHERE customer_number IS NOT NULL
  GROUP BY customer_number, day
),
daily_account AS (
  SELECT account_id, CAST(day + 1 AS DATE) AS feature_date, count(*) AS account_transaction_count
  FROM cal JOIN t ON t.d BETWEEN cal.day - 29 AND cal.day
  GROUP BY account_id, day
),
spine AS (
  SELECT row_number() OVER () AS sid, row_id, user_id, account_id, event_timestamp, label FROM training_spine
),
u AS (
  SELECT s.sid, r.total_transaction_amount, r.transaction_count, r.p2p_transaction_count,
         r.high_amount_transaction_count, r.international_transaction_count
  FROM spine s JOIN rolling r ON r.user_id = s.user_id
   AND CAST(r.feature_date AS TIMESTAMPTZ) <= s.event_timestamp
   AND CAST(r.feature_date AS TIMESTAMPTZ) >= s.event_timestamp - INTERVAL 30 DAY
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY r.feature_date DESC) = 1
),
a AS (
  SELECT s.sid, m.account_transaction_count
  FROM spine s JOIN daily_account m ON m.account_id = s.account_id
   AND CAST(m.feature_date AS TIMESTAMPTZ) <= s.event_timestamp
   AND CAST(m.feature_date AS TIMESTAMPTZ) >= s.event_timestamp - INTERVAL 30 DAY
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY m.feature_date DESC) = 1
),
k AS (
  SELECT s.sid, b.account_risk_score
  FROM spine s JOIN bank_accounts b ON b.account_id = s.account_id
   AND CAST(b.open_date AS TIMESTAMPTZ) <= s.event_timestamp
   AND CAST(b.open_date AS TIMESTAMPTZ) >= s.event_timestamp - INTERVAL 90 DAY
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY b.open_date DESC, b.account_risk_score DESC NULLS LAST, b.risk_rating DESC NULLS LAST, b.entity_id DESC NULLS LAST, b.customer_account_id DESC NULLS LAST) = 1
)
SELECT s.row_id, s.user_id, s.account_id, s.event_timestamp, s.label,
       u.total_transaction_amount, u.transaction_count, u.p2p_transaction_count,
       u.high_amount_transaction_count, u.international_transaction_count,
       a.account_transaction_count, k.account_risk_score
FROM spine s LEFT JOIN u USING (sid) LEFT JOIN a USING (sid) LEFT JOIN k USING (sid)
