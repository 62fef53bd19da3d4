-- Per alert clause: transactions matched, how many carry a fraud flag, and the share.
WITH t AS (
  SELECT DISTINCT transaction_id, risk_score, amount, status FROM txns
), m AS (
  SELECT coalesce(risk_score >= 0.85, false) AS high_risk,
         coalesce(amount >= 5000 AND risk_score >= 0.6, false) AS large_and_risky,
         coalesce(status = 'flagged', false) AS flagged_status,
         transaction_id IN (SELECT transaction_id FROM fraud_flags WHERE transaction_id IS NOT NULL) AS has_flag
  FROM t
), c AS (
  SELECT *, high_risk OR large_and_risky OR flagged_status AS any_rule FROM m
), r AS (
  SELECT 'high_risk' AS rule, count(*) FILTER (WHERE high_risk) AS matched, count(*) FILTER (WHERE high_risk AND has_flag) AS flagged FROM c
  UNION ALL SELECT 'large_and_risky', count(*) FILTER (WHERE large_and_risky), count(*) FILTER (WHERE large_and_risky AND has_flag) FROM c
  UNION ALL SELECT 'flagged_status', count(*) FILTER (WHERE flagged_status), count(*) FILTER (WHERE flagged_status AND has_flag) FROM c
  UNION ALL SELECT 'any_rule', count(*) FILTER (WHERE any_rule), count(*) FILTER (WHERE any_rule AND has_flag) FROM c
  UNION ALL SELECT 'no_rule', count(*) FILTER (WHERE NOT any_rule), count(*) FILTER (WHERE NOT any_rule AND has_flag) FROM c
)
SELECT rule, matched, flagged,
       CAST(((2 * 10000 * flagged + matched) // (2 * nullif(matched, 0))) / 100.0 AS DECIMAL(5,2)) AS flagged_pct
FROM r
