-- Per-account features of the March 2024 window (DuckDB) (DuckDB).
SELECT account_id, DATE '2024-03-01' AS feature_date,
       sum(amount) AS account_total_transaction_amount, count(*) AS account_transaction_count,
       avg(amount) AS account_avg_transaction_amount,
       count(*) FILTER (WHERE is_p2p_transaction = 1) AS account_p2p_transaction_count,
       count(*) FILTER (WHERE is_zelle_transaction = 'Y') AS account_zelle_transaction_count,
       count(*) FILTER (WHERE debit_credit_indicator = 'D') AS account_debit_transaction_count,
       count(*) FILTER (WHERE debit_credit_indicator = 'C') AS account_credit_transaction_count,
       count(*) FILTER (WHERE amount > 10000.0) AS account_high_amount_transaction_count,
       count(*) FILTER (WHERE location_country IS NOT NULL AND location_country <> 'US') AS account_international_transaction_count,
       TIMESTAMP '2024-04-01 00:00:00' AS computed_at
FROM bank_transactions
WHERE transaction_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
  AND transaction_date < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY account_id
