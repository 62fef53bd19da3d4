-- Every stored transaction row with the sorted list of source rules it breaks.
WITH t AS (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS copy_no FROM txns)
SELECT transaction_id, len(r) = 0 AS is_valid, r AS reasons FROM (
  SELECT transaction_id, list_sort(list_filter([
    CASE WHEN transaction_id IS NULL THEN 'null:transaction_id' END,
    CASE WHEN account_id IS NULL THEN 'null:account_id' END,
    CASE WHEN txn_type IS NULL THEN 'null:txn_type' END,
    CASE WHEN amount IS NULL THEN 'null:amount' END,
    CASE WHEN risk_score IS NULL THEN 'null:risk_score' END,
    CASE WHEN transaction_id IS NOT NULL AND copy_no > 1 THEN 'duplicate:transaction_id' END,
    CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) THEN 'fk:account_id' END,
    CASE WHEN txn_type NOT IN ('deposit', 'withdrawal', 'payment', 'transfer', 'refund', 'fee') THEN 'check:txn_type' END,
    CASE WHEN status NOT IN ('pending', 'completed', 'failed', 'flagged', 'reversed') THEN 'check:status' END,
    CASE WHEN amount <= 0 THEN 'check:amount' END,
    CASE WHEN risk_score < 0 OR risk_score > 1 THEN 'check:risk_score' END,
    CASE WHEN length(txn_type) > 30 THEN 'length:txn_type' END,
    CASE WHEN length(merchant) > 100 THEN 'length:merchant' END,
    CASE WHEN length(merchant_category) > 50 THEN 'length:merchant_category' END,
    CASE WHEN length(category) > 50 THEN 'length:category' END,
    CASE WHEN length(status) > 20 THEN 'length:status' END,
    CASE WHEN length(ip_address) > 45 THEN 'length:ip_address' END,
    CASE WHEN length(device_type) > 30 THEN 'length:device_type' END,
    CASE WHEN length(location_city) > 100 THEN 'length:location_city' END,
    CASE WHEN length(location_country) > 50 THEN 'length:location_country' END
  ], lambda x: x IS NOT NULL)) AS r FROM t)
