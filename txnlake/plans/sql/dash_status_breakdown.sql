-- Completed, pending, failed and flagged transactions per minute of the report range.
SELECT date_trunc('minute', timezone('UTC', created_at)) AS time,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'flagged') AS flagged
FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00' GROUP BY 1 ORDER BY 1
