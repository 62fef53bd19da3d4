-- Stored rows with NULL in a required, tested column.
SELECT 'txns.transaction_id' AS check_name, transaction_id AS row_id FROM txns WHERE transaction_id IS NULL
UNION ALL SELECT 'txns.account_id', transaction_id FROM txns WHERE account_id IS NULL
UNION ALL SELECT 'txns.amount', transaction_id FROM txns WHERE amount IS NULL
UNION ALL SELECT 'txns.risk_score', transaction_id FROM txns WHERE risk_score IS NULL
UNION ALL SELECT 'accounts.account_id', account_id FROM accounts WHERE account_id IS NULL
