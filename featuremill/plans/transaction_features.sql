-- What each transaction's user did just before it, over clean current transactions (DuckDB).
WITH valid AS (
  SELECT * FROM bank_transactions
  WHERE customer_number IS NOT NULL AND account_id IS NOT NULL AND transaction_date IS NOT NULL
    AND (amount IS NULL OR isfinite(amount))
),
current_rows AS ({{current_transaction_versions of valid}}),
first_seen AS (
  SELECT customer_number, merchant_name, min(transaction_date) AS first_date FROM current_rows GROUP BY ALL
)
SELECT transaction_id, customer_number AS user_id, transaction_date,
       max(transaction_date) OVER earlier AS previous_transaction_date,
       count(*) OVER day AS user_transaction_count_24h, round(sum(amount) OVER day, 2) AS user_total_amount_24h,
       count(*) OVER month AS user_transaction_count_30d, max(amount) OVER month AS user_max_amount_30d,
       CASE WHEN merchant_name IS NOT NULL THEN transaction_date = first_date END AS is_new_counterparty
FROM current_rows LEFT JOIN first_seen USING (customer_number, merchant_name)
WINDOW earlier AS (PARTITION BY customer_number ORDER BY transaction_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       day AS (PARTITION BY customer_number ORDER BY transaction_date
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       month AS (PARTITION BY customer_number ORDER BY transaction_date
                 RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
