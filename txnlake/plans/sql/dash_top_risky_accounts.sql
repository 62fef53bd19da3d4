-- The ten accounts with the highest mean risk in the report range.
WITH g AS (
  SELECT account_id, count(*) AS total_txns, count(*) FILTER (WHERE status = 'flagged') AS flagged_txns,
         CAST(sum(risk_score) * 1000 AS HUGEINT) AS rs, count(risk_score) AS rn,
         CAST(sum(amount) AS DECIMAL(25,2)) AS total_volume
  FROM (SELECT DISTINCT * FROM txns) WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00' GROUP BY account_id
)
SELECT g.account_id, a.full_name, a.account_type, a.status, total_txns, flagged_txns,
       CAST(sign(rs) * ((2 * abs(rs) + rn) // (2 * nullif(rn, 0))) / 1000.0 AS DECIMAL(4,3)) AS avg_risk_score,
       total_volume
FROM g JOIN accounts a ON a.account_id = g.account_id
ORDER BY avg_risk_score DESC NULLS LAST, g.account_id ASC LIMIT 10
