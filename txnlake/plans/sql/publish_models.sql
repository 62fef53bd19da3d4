-- The five published models with their row counts.
WITH stg AS (
  SELECT DISTINCT transaction_id, account_id, txn_type, amount, merchant, category, status, risk_score, device_type,
         location_city, location_country, is_international, created_at
  FROM txns WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND amount < 1000000
), summary AS (
  SELECT DISTINCT CAST(timezone('UTC', s.created_at) AS DATE), s.txn_type, lower(coalesce(s.category, 'uncategorized')), a.account_type
  FROM stg s LEFT JOIN accounts a ON a.account_id = s.account_id
)
SELECT 'stg_transactions' AS model, 'view' AS materialization, (SELECT count(*) FROM stg) AS row_count
UNION ALL SELECT 'stg_accounts', 'view', (SELECT count(*) FROM accounts WHERE account_id IS NOT NULL)
UNION ALL SELECT 'mart_fraud_metrics', 'table', (SELECT count(*) FROM stg)
UNION ALL SELECT 'mart_account_risk_profile', 'table',
  (SELECT count(DISTINCT s.account_id) FROM stg s JOIN accounts a ON a.account_id = s.account_id)
UNION ALL SELECT 'mart_transaction_summary', 'table', (SELECT count(*) FROM summary)
