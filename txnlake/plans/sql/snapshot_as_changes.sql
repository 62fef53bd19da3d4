-- Existing transactions as snapshot-read changes at 2024-03-25 00:00 UTC.
SELECT transaction_id, account_id, txn_type, amount, merchant, merchant_category, category, status, risk_score, ip_address, device_type, location_city, location_country, is_international, timezone('UTC', created_at) AS created_at, 'r' AS __op, CAST(1711324800000 AS BIGINT) AS __source_ts_ms
FROM (SELECT DISTINCT * FROM txns)
