-- Flagged transactions in the report range and the count's colour band.
SELECT value, CASE WHEN value >= 20 THEN 'red' WHEN value >= 5 THEN 'orange' ELSE 'green' END AS band
FROM (SELECT count(*) FILTER (WHERE status = 'flagged') AS value FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00')
