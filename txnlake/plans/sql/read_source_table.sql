-- Every stored transaction row, as stored.
SELECT transaction_id, account_id, txn_type, amount, merchant, merchant_category, category, status, risk_score,
       ip_address, device_type, location_city, location_country, is_international, timezone('UTC', created_at) AS created_at
FROM txns
