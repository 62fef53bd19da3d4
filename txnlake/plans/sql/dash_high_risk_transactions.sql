-- The 50 riskiest transactions (risk >= 0.700) of the report range with their holder.
SELECT t.transaction_id, t.account_id, a.full_name, t.txn_type, t.amount, t.merchant, t.status, t.risk_score,
       t.location_city, t.is_international, t.device_type, timezone('UTC', t.created_at) AS created_at
FROM (SELECT * FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00' AND risk_score >= 0.7) t JOIN accounts a ON a.account_id = t.account_id
ORDER BY t.risk_score DESC, t.transaction_id ASC LIMIT 50
