-- Per-account features over the 30 days ending on each day D of 2024-01-30 .. 2024-12-31, stamped D + 1 (DuckDB).
WITH t AS (
  SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS d FROM bank_transactions
  WHERE transaction_date IS NOT NULL
),
cal AS (
  SELECT CAST(x AS DATE) AS day FROM range(DATE '2024-01-30', DATE '2025-01-01', INTERVAL 1 DAY) r(x)
)
SELECT account_id, CAST(day + 1 AS DATE) AS feature_date,
       sum(amount) AS account_total_transaction_amount, count(*) AS account_transaction_count,
       avg(amount) AS account_avg_transaction_amount,
       count(*) FILTER (WHERE is_p2p_transaction = 1) AS account_p2p_transaction_count,
       count(*) FILTER (WHERE is_zelle_transaction = 'Y') AS account_zelle_transaction_count,
       count(*) FILTER (WHERE debit_credit_indicator = 'D') AS account_debit_transaction_count,
       count(*) FILTER (WHERE debit_credit_indicator = 'C') AS account_credit_transaction_count,
       count(*) FILTER (WHERE amount > 10000.0) AS account_high_amount_transaction_count,
       count(*) FILTER (WHERE location_country IS NOT NULL AND location_country <> 'US') AS account_international_transaction_count,
       TIMESTAMP '2025-01-01 00:00:00' AS computed_at
FROM cal JOIN t ON t.d BETWEEN cal.day - 29 AND cal.day
GROUP BY account_id, day
