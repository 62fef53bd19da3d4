-- All and flagged transactions per minute of the report range.
SELECT date_trunc('minute', timezone('UTC', created_at)) AS time, count(*) AS total_transactions,
       count(*) FILTER (WHERE status = 'flagged') AS flagged_transactions
FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00' GROUP BY 1 ORDER BY 1
