-- Refund count, amount and largest refund per user in March 2024 (DuckDB).
SELECT customer_number AS user_id, DATE '2024-03-01' AS feature_date,
       count(*) FILTER (WHERE amount < 0) AS refund_count,
       sum(-amount) FILTER (WHERE amount < 0) AS refund_amount,
       max(-amount) FILTER (WHERE amount < 0) AS largest_refund,
       TIMESTAMP '2024-04-01 00:00:00' AS computed_at
FROM bank_transactions
WHERE transaction_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND transaction_date < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY customer_number
