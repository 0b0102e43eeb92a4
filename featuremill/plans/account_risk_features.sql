-- Risk features and age of every account row, dated 2024-04-01 (DuckDB).
SELECT account_id, DATE '2024-04-01' AS feature_date, account_risk_score, risk_rating,
       date_diff('day', open_date, DATE '2024-04-01') AS account_age_days,
       date_diff('day', open_date, DATE '2024-04-01') AS days_since_account_opened,
       entity_id, customer_account_id, TIMESTAMP '2024-04-01 00:00:00' AS computed_at
FROM bank_accounts
