-- Account balance (7-day TTL) and risk (90-day TTL) features as of each spine event (DuckDB).
WITH spine AS (
  SELECT row_number() OVER () AS sid, row_id, account_id, event_timestamp FROM training_spine
),
bal AS (
  SELECT s.sid, a.balance AS account_balance, a.account_status FROM spine s
  JOIN bank_accounts a ON a.account_id = s.account_id
   AND CAST(a.open_date AS TIMESTAMPTZ) <= s.event_timestamp
   AND CAST(a.open_date AS TIMESTAMPTZ) >= s.event_timestamp - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY a.open_date DESC, a.balance DESC NULLS LAST, a.account_currency DESC NULLS LAST, a.account_type DESC NULLS LAST, a.account_status DESC NULLS LAST, a.is_joint_account DESC NULLS LAST, a.is_zelle_enabled DESC NULLS LAST, a.account_holder_name DESC NULLS LAST, a.branch_id DESC NULLS LAST, a.product_identifier DESC NULLS LAST) = 1
),
risk AS (
  SELECT s.sid, a.account_risk_score, a.risk_rating FROM spine s
  JOIN bank_accounts a ON a.account_id = s.account_id
   AND CAST(a.open_date AS TIMESTAMPTZ) <= s.event_timestamp
   AND CAST(a.open_date AS TIMESTAMPTZ) >= s.event_timestamp - INTERVAL 90 DAY
  QUALIFY row_number() OVER (PARTITION BY s.sid ORDER BY a.open_date DESC, a.account_risk_score DESC NULLS LAST, a.risk_rating DESC NULLS LAST, a.entity_id DESC NULLS LAST, a.customer_account_id DESC NULLS LAST) = 1
)
SELECT s.row_id, s.account_id, s.event_timestamp, bal.account_balance, bal.account_status,
       risk.account_risk_score, risk.risk_rating
FROM spine s LEFT JOIN bal USING (sid) LEFT JOIN risk USING (sid)
