-- Every fraud flag row with the sorted list of source rules it breaks.
SELECT flag_id, len(r) = 0 AS is_valid, r AS reasons FROM (
  SELECT flag_id, list_sort(list_filter([
    CASE WHEN flag_id IS NULL THEN 'null:flag_id' END,
    CASE WHEN flag_reason IS NULL THEN 'null:flag_reason' END,
    CASE WHEN transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM txns WHERE transaction_id IS NOT NULL) THEN 'fk:transaction_id' END,
    CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) THEN 'fk:account_id' END,
    CASE WHEN length(flag_reason) > 200 THEN 'length:flag_reason' END,
    CASE WHEN length(flagged_by) > 50 THEN 'length:flagged_by' END
  ], lambda x: x IS NOT NULL)) AS r FROM fraud_flags)
