-- The account balance view's source: key, event time and typed features (DuckDB).
SELECT account_id, CAST(open_date AS TIMESTAMPTZ) AS event_timestamp, balance AS account_balance,
       account_currency, account_type, account_status, is_joint_account, is_zelle_enabled,
       account_holder_name, branch_id, product_identifier
FROM bank_accounts
