-- Every payment row with the sorted list of source rules it breaks.
WITH p AS (SELECT *, min(payment_id) OVER (PARTITION BY reference_id) AS first_ref_holder FROM payments),
acc AS (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
SELECT payment_id, len(r) = 0 AS is_valid, r AS reasons FROM (
  SELECT payment_id, list_sort(list_filter([
    CASE WHEN payment_id IS NULL THEN 'null:payment_id' END,
    CASE WHEN from_account IS NULL THEN 'null:from_account' END,
    CASE WHEN to_account IS NULL THEN 'null:to_account' END,
    CASE WHEN amount IS NULL THEN 'null:amount' END,
    CASE WHEN reference_id IS NOT NULL AND payment_id > first_ref_holder THEN 'duplicate:reference_id' END,
    CASE WHEN from_account IS NOT NULL AND from_account NOT IN (SELECT account_id FROM acc) THEN 'fk:from_account' END,
    CASE WHEN to_account IS NOT NULL AND to_account NOT IN (SELECT account_id FROM acc) THEN 'fk:to_account' END,
    CASE WHEN amount <= 0 THEN 'check:amount' END,
    CASE WHEN payment_method NOT IN ('ACH', 'wire', 'card', 'peer', 'crypto') THEN 'check:payment_method' END,
    CASE WHEN status NOT IN ('initiated', 'processing', 'completed', 'failed', 'reversed') THEN 'check:status' END,
    CASE WHEN length(payment_method) > 30 THEN 'length:payment_method' END,
    CASE WHEN length(status) > 20 THEN 'length:status' END,
    CASE WHEN length(reference_id) > 50 THEN 'length:reference_id' END
  ], lambda x: x IS NOT NULL)) AS r FROM p)
