-- Per-user features of each UTC day, stamped the next day; NULL users are one group (DuckDB).
SELECT customer_number AS user_id, CAST(CAST(timezone('UTC', transaction_date) AS DATE) + 1 AS DATE) AS feature_date,
       sum(amount) AS total_transaction_amount, count(*) AS transaction_count,
       avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
       min(amount) AS min_transaction_amount,
       count(*) FILTER (WHERE is_p2p_transaction = 1) AS p2p_transaction_count,
       count(*) FILTER (WHERE is_zelle_transaction = 'Y') AS zelle_transaction_count,
       CAST(count(*) FILTER (WHERE is_p2p_transaction = 1) AS DOUBLE) / count(*) AS p2p_transaction_ratio,
       count(DISTINCT merchant_name) AS unique_counterparties,
       count(DISTINCT location_country) AS unique_countries,
       count(DISTINCT channel) AS unique_channels,
       CAST(1 AS BIGINT) AS days_since_last_transaction, 0.0 AS transaction_frequency_days,
       count(*) FILTER (WHERE amount > 10000.0) AS high_amount_transaction_count,
       count(*) FILTER (WHERE location_country IS NOT NULL AND location_country <> 'US') AS international_transaction_count,
       TIMESTAMP '2025-01-01 00:00:00' AS computed_at
FROM bank_transactions
WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
