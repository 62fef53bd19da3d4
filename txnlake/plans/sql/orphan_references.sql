-- Rows whose non-NULL reference points to a missing account or transaction.
SELECT 'txns.account_id' AS reference, transaction_id AS child_id, account_id AS missing_value
FROM (SELECT DISTINCT transaction_id, account_id FROM txns) t
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL SELECT 'payments.from_account', payment_id, from_account FROM payments
WHERE from_account IS NOT NULL AND from_account NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL SELECT 'payments.to_account', payment_id, to_account FROM payments
WHERE to_account IS NOT NULL AND to_account NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL SELECT 'fraud_flags.account_id', flag_id, account_id FROM fraud_flags
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL SELECT 'fraud_flags.transaction_id', flag_id, transaction_id FROM fraud_flags
WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM txns WHERE transaction_id IS NOT NULL)
