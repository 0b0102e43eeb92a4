-- Every declared feature of all views for every lookup request, as of the request (DuckDB).
WITH users AS ({{rolling_user_history}}),
accounts AS ({{rolling_account_history}}),
customers AS ({{customer_history}}),
spine AS (SELECT row_number() OVER () AS sid, * FROM lookup_requests),
u AS (
  SELECT s.sid, h.* FROM spine s JOIN users h ON h.user_id = s.user_id
   AND CAST(h.feature_date AS TIMESTAMPTZ) BETWEEN s.requested_at - INTERVAL 30 DAY AND s.requested_at
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY h.feature_date DESC) = 1
),
a AS (
  SELECT s.sid, h.* FROM spine s JOIN accounts h ON h.account_id = s.account_id
   AND CAST(h.feature_date AS TIMESTAMPTZ) BETWEEN s.requested_at - INTERVAL 30 DAY AND s.requested_at
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY h.feature_date DESC) = 1
),
c AS (
  SELECT s.sid, h.* FROM spine s JOIN customers h ON h.customer_id = s.customer_id
   AND CAST(h.feature_date AS TIMESTAMPTZ) BETWEEN s.requested_at - INTERVAL 30 DAY AND s.requested_at
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY h.feature_date DESC,
    h.customer_risk_score DESC NULLS LAST, h.customer_risk_rating DESC NULLS LAST, h.customer_segment DESC NULLS LAST, h.total_accounts DESC NULLS LAST,
    h.active_accounts DESC NULLS LAST, h.customer_age_days DESC NULLS LAST, h.total_balance DESC NULLS LAST, h.avg_account_balance DESC NULLS LAST,
    h.max_account_balance DESC NULLS LAST) = 1
),
b AS (
  SELECT s.sid, h.* FROM spine s JOIN bank_accounts h ON h.account_id = s.account_id
   AND CAST(h.open_date AS TIMESTAMPTZ) BETWEEN s.requested_at - INTERVAL 7 DAY AND s.requested_at
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY h.open_date DESC,
    h.balance DESC NULLS LAST, h.account_currency DESC NULLS LAST, h.account_type DESC NULLS LAST, h.account_status DESC NULLS LAST,
    h.is_joint_account DESC NULLS LAST, h.is_zelle_enabled DESC NULLS LAST, h.account_holder_name DESC NULLS LAST, h.branch_id DESC NULLS LAST,
    h.product_identifier DESC NULLS LAST) = 1
),
r AS (
  SELECT s.sid, h.* FROM spine s JOIN bank_accounts h ON h.account_id = s.account_id
   AND CAST(h.open_date AS TIMESTAMPTZ) BETWEEN s.requested_at - INTERVAL 90 DAY AND s.requested_at
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY h.open_date DESC,
    h.account_risk_score DESC NULLS LAST, h.risk_rating DESC NULLS LAST, h.entity_id DESC NULLS LAST, h.customer_account_id DESC NULLS LAST) = 1
)
SELECT s.request_id, s.user_id, s.account_id, s.customer_id, s.requested_at,
       u.total_transaction_amount, u.transaction_count, u.avg_transaction_amount, u.max_transaction_amount,
       u.min_transaction_amount, u.p2p_transaction_count, u.zelle_transaction_count, u.p2p_transaction_ratio,
       u.unique_counterparties, u.unique_countries, u.unique_channels, u.days_since_last_transaction,
       u.transaction_frequency_days, u.high_amount_transaction_count, u.international_transaction_count,
       a.account_total_transaction_amount, a.account_transaction_count, a.account_avg_transaction_amount,
       a.account_p2p_transaction_count, a.account_zelle_transaction_count, a.account_debit_transaction_count,
       a.account_credit_transaction_count, a.account_high_amount_transaction_count,
       a.account_international_transaction_count,
       c.customer_risk_score, c.customer_risk_rating, c.customer_segment, c.total_accounts, c.active_accounts,
       c.customer_age_days, c.total_balance, c.avg_account_balance, c.max_account_balance,
       b.balance AS account_balance, b.account_currency, b.account_type, b.account_status, b.is_joint_account,
       b.is_zelle_enabled, b.account_holder_name, b.branch_id, b.product_identifier,
       r.account_risk_score, r.risk_rating,
       date_diff('day', r.open_date, CAST(timezone('UTC', s.requested_at) AS DATE)) AS account_age_days,
       date_diff('day', r.open_date, CAST(timezone('UTC', s.requested_at) AS DATE)) AS days_since_account_opened,
       r.entity_id, r.customer_account_id
FROM spine s LEFT JOIN u USING (sid) LEFT JOIN a USING (sid) LEFT JOIN c USING (sid) LEFT JOIN b USING (sid)
LEFT JOIN r USING (sid)
