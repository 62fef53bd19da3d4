-- Accounts whose status is exactly active.
SELECT count(*) FILTER (WHERE status = 'active') AS value FROM accounts
