-- Every feed row with the first failing quarantine rule, NULL when valid (DuckDB).
SELECT *,
       CASE WHEN customer_number IS NULL THEN 'null_user'
            WHEN account_id IS NULL THEN 'null_account'
            WHEN transaction_date IS NULL THEN 'null_date'
            WHEN isnan(amount) OR isinf(amount) THEN 'nan_amount' END AS quarantine_reason
FROM bank_transactions
