-- Flagged percentage in the report range, half up to 2 places, 0 when empty.
SELECT CAST(coalesce(((2 * 10000 * f + n) // (2 * nullif(n, 0))) / 100.0, 0) AS DECIMAL(5,2)) AS value
FROM (SELECT count(*) FILTER (WHERE status = 'flagged') AS f, count(*) AS n FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00')
