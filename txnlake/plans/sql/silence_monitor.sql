-- Transactions in the 60 seconds before a stale clock (newest + 10 min), and whether none arrived.
SELECT recent_count, recent_count = 0 AS fired FROM (
  SELECT count(*) AS recent_count FROM (SELECT DISTINCT * FROM txns)
  WHERE created_at > (SELECT max(created_at) FROM txns) + INTERVAL 600 SECOND - INTERVAL 60 SECOND)
