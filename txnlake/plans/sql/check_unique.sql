-- Values held by more than one row in a column declared unique.
SELECT 'txns.transaction_id' AS check_name, CAST(transaction_id AS VARCHAR) AS value, count(*) AS occurrences
FROM txns WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'accounts.account_id', CAST(account_id AS VARCHAR), count(*)
FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL SELECT 'accounts.email', email, count(*)
FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'payments.reference_id', reference_id, count(*)
FROM payments WHERE reference_id IS NOT NULL GROUP BY reference_id HAVING count(*) > 1
