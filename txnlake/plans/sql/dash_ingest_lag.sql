-- Whole seconds from the newest transaction to a live clock (newest + 30 s).
SELECT CAST(coalesce(((2 * (epoch_us(mx + INTERVAL 30 SECOND) - epoch_us(mx)) + 1000000) // 2000000), 0) AS BIGINT) AS value
FROM (SELECT max(created_at) AS mx FROM txns)
