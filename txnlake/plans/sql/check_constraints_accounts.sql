-- Every account row with the sorted list of source rules it breaks.
WITH a AS (
  SELECT *, min(account_id) OVER (PARTITION BY email) AS first_email_holder,
         row_number() OVER (PARTITION BY account_id) AS place FROM accounts)
SELECT account_id, len(r) = 0 AS is_valid, r AS reasons FROM (
  SELECT account_id, list_sort(list_filter([
    CASE WHEN account_id IS NULL THEN 'null:account_id' END,
    CASE WHEN user_id IS NULL THEN 'null:user_id' END,
    CASE WHEN full_name IS NULL THEN 'null:full_name' END,
    CASE WHEN email IS NULL THEN 'null:email' END,
    CASE WHEN account_type IS NULL THEN 'null:account_type' END,
    CASE WHEN balance IS NULL THEN 'null:balance' END,
    CASE WHEN email IS NOT NULL AND account_id > first_email_holder THEN 'duplicate:email' END,
    CASE WHEN account_id IS NOT NULL AND place > 1 THEN 'duplicate:account_id' END,
    CASE WHEN account_type NOT IN ('checking', 'savings', 'credit', 'investment') THEN 'check:account_type' END,
    CASE WHEN status NOT IN ('active', 'frozen', 'closed', 'pending') THEN 'check:status' END,
    CASE WHEN length(full_name) > 100 THEN 'length:full_name' END,
    CASE WHEN length(email) > 100 THEN 'length:email' END,
    CASE WHEN length(account_type) > 20 THEN 'length:account_type' END,
    CASE WHEN length(currency) > 3 THEN 'length:currency' END,
    CASE WHEN length(status) > 20 THEN 'length:status' END,
    CASE WHEN length(country) > 50 THEN 'length:country' END
  ], lambda x: x IS NOT NULL)) AS r FROM a)
