-- The current version of each transaction by arrival time (DuckDB).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY ingested_at DESC NULLS LAST, amount DESC NULLS LAST, customer_number DESC NULLS LAST, account_id DESC NULLS LAST, transaction_date DESC NULLS LAST, is_p2p_transaction DESC NULLS LAST, is_zelle_transaction DESC NULLS LAST, debit_credit_indicator DESC NULLS LAST, merchant_name DESC NULLS LAST, location_country DESC NULLS LAST, channel DESC NULLS LAST, memo DESC NULLS LAST) AS rn
  FROM bank_transactions
) WHERE rn = 1
