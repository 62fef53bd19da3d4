-- Completed volume per minute of the report range.
SELECT date_trunc('minute', timezone('UTC', created_at)) AS time, CAST(sum(amount) AS DECIMAL(25,2)) AS volume
FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00' AND status = 'completed' GROUP BY 1 ORDER BY 1
