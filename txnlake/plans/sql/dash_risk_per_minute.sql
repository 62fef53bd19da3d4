-- Mean risk per minute of the report range, half up to 3 places.
SELECT time, CAST(sign(rs) * ((2 * abs(rs) + rn) // (2 * nullif(rn, 0))) / 1000.0 AS DECIMAL(4,3)) AS avg_risk_score
FROM (SELECT date_trunc('minute', timezone('UTC', created_at)) AS time,
             CAST(coalesce(sum(risk_score), 0) * 1000 AS HUGEINT) AS rs, count(risk_score) AS rn
      FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00' GROUP BY 1) ORDER BY 1
