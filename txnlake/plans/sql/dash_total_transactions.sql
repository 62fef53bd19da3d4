-- Transactions created in the report range (copies once).
SELECT count(*) AS value FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00'
