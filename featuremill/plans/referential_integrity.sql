-- Rows whose keys point to no customer or account, per relation (DuckDB).
SELECT 'transactions.customer_number->customers' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.customer_number IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.customer_number IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN c.customer_number IS NOT NULL AND p.k IS NULL THEN c.customer_number END) AS orphan_keys
FROM bank_transactions c LEFT JOIN (SELECT DISTINCT customer_id AS k FROM bank_customers WHERE customer_id IS NOT NULL) p ON p.k = c.customer_number
UNION ALL
SELECT 'transactions.account_id->accounts' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.account_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.account_id IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN c.account_id IS NOT NULL AND p.k IS NULL THEN c.account_id END) AS orphan_keys
FROM bank_transactions c LEFT JOIN (SELECT DISTINCT account_id AS k FROM bank_accounts WHERE account_id IS NOT NULL) p ON p.k = c.account_id
UNION ALL
SELECT 'accounts.customer_id->customers' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.customer_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.customer_id IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN c.customer_id IS NOT NULL AND p.k IS NULL THEN c.customer_id END) AS orphan_keys
FROM bank_accounts c LEFT JOIN (SELECT DISTINCT customer_id AS k FROM bank_customers WHERE customer_id IS NOT NULL) p ON p.k = c.customer_id
UNION ALL
SELECT 'entities.customer_entity_id->customers' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.customer_entity_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.customer_entity_id IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN c.customer_entity_id IS NOT NULL AND p.k IS NULL THEN c.customer_entity_id END) AS orphan_keys
FROM risk_entities c LEFT JOIN (SELECT DISTINCT customer_id AS k FROM bank_customers WHERE customer_id IS NOT NULL) p ON p.k = c.customer_entity_id
UNION ALL
SELECT 'spine.user_id->customers' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.user_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.user_id IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN c.user_id IS NOT NULL AND p.k IS NULL THEN c.user_id END) AS orphan_keys
FROM training_spine c LEFT JOIN (SELECT DISTINCT customer_id AS k FROM bank_customers WHERE customer_id IS NOT NULL) p ON p.k = c.user_id
UNION ALL
SELECT 'spine.account_id->accounts' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.account_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.account_id IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN c.account_id IS NOT NULL AND p.k IS NULL THEN c.account_id END) AS orphan_keys
FROM training_spine c LEFT JOIN (SELECT DISTINCT account_id AS k FROM bank_accounts WHERE account_id IS NOT NULL) p ON p.k = c.account_id
UNION ALL
SELECT 'requests.user_id->customers' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.user_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.user_id IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN c.user_id IS NOT NULL AND p.k IS NULL THEN c.user_id END) AS orphan_keys
FROM lookup_requests c LEFT JOIN (SELECT DISTINCT customer_id AS k FROM bank_customers WHERE customer_id IS NOT NULL) p ON p.k = c.user_id
UNION ALL
SELECT 'requests.account_id->accounts' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.account_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.account_id IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN c.account_id IS NOT NULL AND p.k IS NULL THEN c.account_id END) AS orphan_keys
FROM lookup_requests c LEFT JOIN (SELECT DISTINCT account_id AS k FROM bank_accounts WHERE account_id IS NOT NULL) p ON p.k = c.account_id
