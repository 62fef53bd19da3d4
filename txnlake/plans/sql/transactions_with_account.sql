-- Every transaction with its account holder's attributes, orphans kept.
SELECT t.transaction_id, t.account_id, a.full_name, a.account_type, a.status AS account_status,
       a.account_id IS NOT NULL AS has_account
FROM (SELECT DISTINCT transaction_id, account_id FROM txns) t
LEFT JOIN accounts a ON a.account_id = t.account_id
