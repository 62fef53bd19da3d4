-- Values outside the allowed lists of enumerated columns, with row counts.
SELECT 'txns.txn_type' AS check_name, txn_type AS value, count(*) AS row_count FROM txns
WHERE txn_type IS NOT NULL AND txn_type NOT IN ('deposit', 'withdrawal', 'payment', 'transfer', 'refund', 'fee') GROUP BY 2
UNION ALL SELECT 'txns.status', status, count(*) FROM txns
WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'failed', 'flagged', 'reversed') GROUP BY 2
UNION ALL SELECT 'accounts.account_type', account_type, count(*) FROM accounts
WHERE account_type IS NOT NULL AND account_type NOT IN ('checking', 'savings', 'credit', 'investment') GROUP BY 2
UNION ALL SELECT 'accounts.status', status, count(*) FROM accounts
WHERE status IS NOT NULL AND status NOT IN ('active', 'frozen', 'closed', 'pending') GROUP BY 2
UNION ALL SELECT 'payments.payment_method', payment_method, count(*) FROM payments
WHERE payment_method IS NOT NULL AND payment_method NOT IN ('ACH', 'wire', 'card', 'peer', 'crypto') GROUP BY 2
UNION ALL SELECT 'payments.status', status, count(*) FROM payments
WHERE status IS NOT NULL AND status NOT IN ('initiated', 'processing', 'completed', 'failed', 'reversed') GROUP BY 2
