-- Transactions whose risk lies outside [0, 1] or whose amount is not positive.
SELECT 'risk_score between 0 and 1' AS rule, transaction_id, CAST(risk_score AS VARCHAR) AS value
FROM txns WHERE risk_score IS NOT NULL AND NOT (risk_score BETWEEN 0 AND 1)
UNION ALL SELECT 'amount > 0', transaction_id, CAST(amount AS VARCHAR)
FROM txns WHERE amount IS NOT NULL AND NOT (amount > 0)
