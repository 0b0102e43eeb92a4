-- Newest features of all views for every lookup request, no TTL (DuckDB).
WITH users AS ({{monthly_user_history}}),
accounts AS ({{monthly_account_history}}),
customers AS ({{customer_features}}),
u AS (
  SELECT * FROM users h WHERE user_id IS NOT NULL AND feature_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY feature_date DESC) = 1
),
a AS (
  SELECT * FROM accounts h WHERE account_id IS NOT NULL AND feature_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY feature_date DESC) = 1
),
c AS (
  SELECT * FROM customers h WHERE customer_id IS NOT NULL AND feature_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feature_date DESC,
    h.customer_risk_score DESC NULLS LAST, h.customer_risk_rating DESC NULLS LAST, h.customer_segment DESC NULLS LAST, h.total_accounts DESC NULLS LAST,
    h.active_accounts DESC NULLS LAST, h.customer_age_days DESC NULLS LAST, h.total_balance DESC NULLS LAST, h.avg_account_balance DESC NULLS LAST,
    h.max_account_balance DESC NULLS LAST) = 1
),
b AS (
  SELECT * FROM bank_accounts h WHERE account_id IS NOT NULL AND open_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY open_date DESC,
    h.balance DESC NULLS LAST, h.account_currency DESC NULLS LAST, h.account_type DESC NULLS LAST, h.account_status DESC NULLS LAST,
    h.is_joint_account DESC NULLS LAST, h.is_zelle_enabled DESC NULLS LAST, h.account_holder_name DESC NULLS LAST, h.branch_id DESC NULLS LAST,
    h.product_identifier DESC NULLS LAST) = 1
),
r AS (
  SELECT * FROM bank_accounts h WHERE account_id IS NOT NULL AND open_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY open_date DESC,
    h.account_risk_score DESC NULLS LAST, h.risk_rating DESC NULLS LAST, h.entity_id DESC NULLS LAST, h.customer_account_id DESC NULLS LAST) = 1
)
SELECT q.request_id, q.user_id, q.account_id, q.customer_id, u.total_transaction_amount, u.transaction_count,
       u.p2p_transaction_count, a.account_transaction_count, b.balance AS account_balance, r.account_risk_score,
       c.customer_risk_score, c.customer_segment
FROM lookup_requests q LEFT JOIN u ON u.user_id = q.user_id LEFT JOIN a ON a.account_id = q.account_id
LEFT JOIN b ON b.account_id = q.account_id LEFT JOIN r ON r.account_id = q.account_id
LEFT JOIN c ON c.customer_id = q.customer_id
