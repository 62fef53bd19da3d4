-- Staged transactions: valid ids and amounts, defaults, lower-cased labels, time parts (UTC).
SELECT transaction_id, account_id, txn_type,
       CAST(round(amount, 2) AS DECIMAL(15,2)) AS amount,
       coalesce(merchant, 'Unknown') AS merchant,
       lower(coalesce(category, 'uncategorized')) AS category,
       lower(status) AS status,
       CAST(round(risk_score, 3) AS DECIMAL(4,3)) AS risk_score,
       coalesce(device_type, 'unknown') AS device_type,
       coalesce(location_city, 'Unknown') AS location_city,
       coalesce(location_country, 'USA') AS location_country,
       is_international,
       timezone('UTC', created_at) AS txn_timestamp,
       CAST(timezone('UTC', created_at) AS DATE) AS txn_date,
       CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS txn_hour,
       CAST(dayofweek(timezone('UTC', created_at)) AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT * FROM txns)
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND amount < 1000000
