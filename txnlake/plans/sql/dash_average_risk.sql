-- Mean risk in the report range, half up to 3 places, 0 when none.
SELECT CAST(coalesce(sign(rs) * ((2 * abs(rs) + rn) // (2 * nullif(rn, 0))) / 1000.0, 0) AS DECIMAL(4,3)) AS value
FROM (SELECT CAST(coalesce(sum(risk_score), 0) * 1000 AS HUGEINT) AS rs, count(risk_score) AS rn FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00')
