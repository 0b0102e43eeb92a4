-- Per-account features of every calendar month of 2024, stamped on the next month's first day (DuckDB).
WITH t AS (
  SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', transaction_date) AS DATE)) + INTERVAL 1 MONTH AS DATE) AS fd
  FROM bank_transactions
  WHERE transaction_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT account_id, fd AS feature_date,
       sum(amount) AS account_total_transaction_amount, count(*) AS account_transaction_count,
       avg(amount) AS account_avg_transaction_amount,
       count(*) FILTER (WHERE is_p2p_transaction = 1) AS account_p2p_transaction_count,
       count(*) FILTER (WHERE is_zelle_transaction = 'Y') AS account_zelle_transaction_count,
       count(*) FILTER (WHERE debit_credit_indicator = 'D') AS account_debit_transaction_count,
       count(*) FILTER (WHERE debit_credit_indicator = 'C') AS account_credit_transaction_count,
       count(*) FILTER (WHERE amount > 10000.0) AS account_high_amount_transaction_count,
       count(*) FILTER (WHERE location_country IS NOT NULL AND location_country <> 'US') AS account_international_transaction_count,
       TIMESTAMP '2025-01-01 00:00:00' AS computed_at
FROM t
GROUP BY account_id, fd
