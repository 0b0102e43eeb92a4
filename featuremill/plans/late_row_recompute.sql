-- Months of 2024 touched by rows arriving from 2024-12-01, with stored user rows (DuckDB).
WITH t AS (
  SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', transaction_date) AS DATE)) + INTERVAL 1 MONTH AS DATE) AS fd
  FROM bank_transactions WHERE transaction_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
a AS (SELECT fd, count(*) AS arrived_rows FROM t WHERE ingested_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY fd),
u AS (SELECT fd, count(DISTINCT customer_number) AS user_rows FROM t GROUP BY fd)
SELECT a.fd AS feature_date, a.arrived_rows, coalesce(u.user_rows, 0) AS user_rows
FROM a LEFT JOIN u USING (fd)
