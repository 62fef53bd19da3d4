-- Transactions of the report range per device, NULL labelled unknown.
SELECT coalesce(device_type, 'unknown') AS metric, count(*) AS value FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00' GROUP BY 1
