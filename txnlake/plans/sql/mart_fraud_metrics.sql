-- Scored staged transactions with the rule-based fraud-suspect flag.
WITH s AS (
  SELECT transaction_id, account_id, txn_type, CAST(amount AS DECIMAL(15,2)) AS amount,
         coalesce(merchant, 'Unknown') AS merchant, lower(coalesce(category, 'uncategorized')) AS category,
         lower(status) AS status, CAST(risk_score AS DECIMAL(4,3)) AS risk_score,
         coalesce(device_type, 'unknown') AS device_type, coalesce(location_city, 'Unknown') AS location_city,
         coalesce(location_country, 'USA') AS location_country, is_international,
         timezone('UTC', created_at) AS txn_timestamp, CAST(timezone('UTC', created_at) AS DATE) AS txn_date,
         CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS txn_hour
  FROM (SELECT DISTINCT * FROM txns)
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND amount < 1000000
), f AS (
  SELECT *,
    CASE WHEN risk_score >= 0.9 THEN 'critical' WHEN risk_score >= 0.7 THEN 'high'
         WHEN risk_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier,
    amount >= 5000 AS is_large_transaction,
    (txn_hour < 6 OR txn_hour >= 23) AS is_after_hours
  FROM s
)
SELECT *,
  coalesce(status = 'flagged', false) OR coalesce(risk_score >= 0.9, false)
  OR coalesce(is_international AND amount > 3000, false)
  OR coalesce(is_large_transaction AND is_after_hours, false)
  OR coalesce(risk_score >= 0.7 AND is_international, false) AS is_fraud_suspect
FROM f
