-- Transactions breaking an alert rule, with the account holder's name.
SELECT t.transaction_id, t.account_id, a.full_name, t.txn_type, t.amount, t.merchant, t.status, t.risk_score,
       t.is_international, t.location_city, t.location_country, t.device_type,
       timezone('UTC', t.created_at) AS created_at
FROM (SELECT DISTINCT * FROM txns) t JOIN accounts a ON a.account_id = t.account_id
WHERE coalesce(t.risk_score >= 0.85, false) OR coalesce(t.amount >= 5000 AND t.risk_score >= 0.6, false)
   OR coalesce(t.status = 'flagged', false)
