-- Accounts whose status is exactly frozen.
SELECT count(*) FILTER (WHERE status = 'frozen') AS value FROM accounts
