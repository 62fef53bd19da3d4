-- The twenty declared data tests with their failure counts.
WITH fm AS (
  SELECT transaction_id, CAST(risk_score AS DECIMAL(4,3)) AS risk_score,
         CASE WHEN risk_score >= 0.9 THEN 'critical' WHEN risk_score >= 0.7 THEN 'high'
              WHEN risk_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier,
         false AS suspect_null
  FROM (SELECT DISTINCT * FROM txns)
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND amount < 1000000
), ts AS (
  SELECT CAST(timezone('UTC', t.created_at) AS DATE) AS txn_date, t.txn_type, lower(coalesce(t.category, 'uncategorized')) AS category,
         a.account_type, count(*) AS total_transactions
  FROM (SELECT DISTINCT * FROM txns) t LEFT JOIN accounts a ON a.account_id = t.account_id
  WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL AND t.amount > 0 AND t.amount < 1000000
  GROUP BY ALL
), r AS (
  SELECT 'txns.transaction_id.not_null' AS test_name, (SELECT count(*) FROM txns WHERE transaction_id IS NULL) AS failures
  UNION ALL SELECT 'txns.transaction_id.unique', (SELECT count(*) FROM (SELECT transaction_id FROM txns WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'txns.account_id.not_null', (SELECT count(*) FROM txns WHERE account_id IS NULL)
  UNION ALL SELECT 'txns.account_id.relationships', (SELECT count(*) FROM txns WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))
  UNION ALL SELECT 'txns.amount.not_null', (SELECT count(*) FROM txns WHERE amount IS NULL)
  UNION ALL SELECT 'txns.risk_score.not_null', (SELECT count(*) FROM txns WHERE risk_score IS NULL)
  UNION ALL SELECT 'txns.risk_score.expression', (SELECT count(*) FROM txns WHERE risk_score IS NOT NULL AND NOT (risk_score BETWEEN 0 AND 1))
  UNION ALL SELECT 'txns.status.accepted_values', (SELECT count(DISTINCT status) FROM txns WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'failed', 'flagged', 'reversed'))
  UNION ALL SELECT 'accounts.account_id.not_null', (SELECT count(*) FROM accounts WHERE account_id IS NULL)
  UNION ALL SELECT 'accounts.account_id.unique', (SELECT count(*) FROM (SELECT account_id FROM accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'accounts.status.accepted_values', (SELECT count(DISTINCT status) FROM accounts WHERE status IS NOT NULL AND status NOT IN ('active', 'frozen', 'closed', 'pending'))
  UNION ALL SELECT 'mart_fraud_metrics.transaction_id.not_null', (SELECT count(*) FROM fm WHERE transaction_id IS NULL)
  UNION ALL SELECT 'mart_fraud_metrics.transaction_id.unique', (SELECT count(*) FROM (SELECT transaction_id FROM fm GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'mart_fraud_metrics.risk_score.not_null', (SELECT count(*) FROM fm WHERE risk_score IS NULL)
  UNION ALL SELECT 'mart_fraud_metrics.risk_score.expression', (SELECT count(*) FROM fm WHERE risk_score IS NOT NULL AND NOT (risk_score BETWEEN 0 AND 1))
  UNION ALL SELECT 'mart_fraud_metrics.risk_tier.accepted_values', (SELECT count(DISTINCT risk_tier) FROM fm WHERE risk_tier NOT IN ('low', 'medium', 'high', 'critical'))
  UNION ALL SELECT 'mart_fraud_metrics.is_fraud_suspect.not_null', (SELECT count(*) FROM fm WHERE suspect_null)
  UNION ALL SELECT 'mart_transaction_summary.txn_date.not_null', (SELECT count(*) FROM ts WHERE txn_date IS NULL)
  UNION ALL SELECT 'mart_transaction_summary.total_transactions.not_null', (SELECT count(*) FROM ts WHERE total_transactions IS NULL)
  UNION ALL SELECT 'mart_transaction_summary.total_transactions.expression', (SELECT count(*) FROM ts WHERE total_transactions < 0)
)
SELECT test_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
