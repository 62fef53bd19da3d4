-- Staleness of each source table against 2024-03-25 00:03:00 UTC.
WITH n AS (
  SELECT 'txns' AS table_name, max(timezone('UTC', created_at)) AS newest FROM txns
  UNION ALL SELECT 'accounts', max(timezone('UTC', updated_at)) FROM accounts
), a AS (
  SELECT table_name, newest,
         (epoch_us(TIMESTAMP '2024-03-25 00:03:00') - epoch_us(newest)) / 1000000.0 AS age_seconds FROM n
)
SELECT table_name, newest, CAST(age_seconds AS DOUBLE) AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 300 THEN 'error' WHEN age_seconds > 120 THEN 'warn' ELSE 'pass' END AS status
FROM a
