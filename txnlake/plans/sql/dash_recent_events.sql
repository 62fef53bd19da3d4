-- Transactions created in the 60 seconds before a live clock (newest + 30 s).
SELECT count(*) AS value FROM (SELECT DISTINCT * FROM txns)
WHERE created_at > (SELECT max(created_at) FROM txns) + INTERVAL 30 SECOND - INTERVAL 60 SECOND
