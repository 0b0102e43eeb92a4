-- Balance features of every account row, dated 2024-04-01 (DuckDB).
SELECT account_id, DATE '2024-04-01' AS feature_date, balance AS account_balance, account_currency, account_type,
       account_status, is_joint_account, is_zelle_enabled, account_holder_name, branch_id, product_identifier,
       TIMESTAMP '2024-04-01 00:00:00' AS computed_at
FROM bank_accounts
