-- Monthly user features of the current versions of valid transactions (DuckDB).
WITH valid AS (
  SELECT * FROM bank_transactions
  WHERE customer_number IS NOT NULL AND account_id IS NOT NULL AND transaction_date IS NOT NULL
    AND (amount IS NULL OR isfinite(amount))
),
current_rows AS ({{current_transaction_versions of valid}})
SELECT * FROM ({{monthly_user_history of current_rows}})
