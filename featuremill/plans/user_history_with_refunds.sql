-- The stored monthly user history after a refund count was added and filled from August on (DuckDB).
WITH refunds AS (
  SELECT customer_number AS user_id,
         CAST(date_trunc('month', CAST(timezone('UTC', transaction_date) AS DATE)) + INTERVAL 1 MONTH AS DATE) AS feature_date,
         count(*) FILTER (WHERE amount < 0) AS refunds
  FROM bank_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT h.user_id, h.feature_date, h.total_transaction_amount, h.transaction_count, h.avg_transaction_amount, h.max_transaction_amount, h.min_transaction_amount, h.p2p_transaction_count, h.zelle_transaction_count, h.p2p_transaction_ratio, h.unique_counterparties, h.unique_countries, h.unique_channels, h.days_since_last_transaction, h.transaction_frequency_days, h.high_amount_transaction_count, h.international_transaction_count,
       CASE WHEN h.feature_date > DATE '2024-07-01' THEN r.refunds END AS refund_transaction_count, h.computed_at
FROM ({{monthly_user_history}}) h JOIN refunds r USING (user_id, feature_date)
