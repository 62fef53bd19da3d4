-- Risk tier, large flag and time features of every transaction.
SELECT transaction_id,
       CASE WHEN risk_score >= 0.9 THEN 'critical' WHEN risk_score >= 0.7 THEN 'high'
            WHEN risk_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier,
       amount >= 5000 AS is_large_transaction,
       CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS txn_hour,
       CAST(timezone('UTC', created_at) AS DATE) AS txn_date,
       CAST(dayofweek(timezone('UTC', created_at)) AS INTEGER) AS day_of_week,
       dayofweek(timezone('UTC', created_at)) IN (0, 6) AS is_weekend,
       hour(timezone('UTC', created_at)) < 6 OR hour(timezone('UTC', created_at)) >= 23 AS is_after_hours
FROM (SELECT DISTINCT * FROM txns)
