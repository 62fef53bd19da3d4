-- The newest thousand stored transaction rows.
SELECT transaction_id, timezone('UTC', created_at) AS created_at, status, risk_score FROM txns
ORDER BY created_at DESC NULLS LAST, transaction_id DESC NULLS LAST LIMIT 1000
