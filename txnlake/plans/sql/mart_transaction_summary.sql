-- Daily summary per date, type, category and account type (orphans under a NULL type).
WITH s AS (
  SELECT account_id, txn_type, amount, lower(coalesce(category, 'uncategorized')) AS category,
         lower(status) AS status, risk_score, is_international,
         CAST(timezone('UTC', created_at) AS DATE) AS txn_date
  FROM (SELECT DISTINCT * FROM txns)
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND amount < 1000000
), g AS (
  SELECT s.txn_date, s.txn_type, s.category, acc.account_type,
         count(*) AS n, sum(s.amount) AS vol, max(s.amount) AS mx,
         count(*) FILTER (WHERE s.status = 'completed') AS completed_count,
         count(*) FILTER (WHERE s.status = 'failed') AS failed_count,
         count(*) FILTER (WHERE s.status = 'flagged') AS flagged_count,
         count(*) FILTER (WHERE s.is_international) AS international_count,
         CAST(sum(s.risk_score) * 1000 AS HUGEINT) AS rs, count(s.risk_score) AS rn,
         count(*) FILTER (WHERE s.risk_score >= 0.9) AS critical_risk_count,
         count(*) FILTER (WHERE s.risk_score >= 0.7 AND s.risk_score < 0.9) AS high_risk_count
  FROM s LEFT JOIN accounts acc ON acc.account_id = s.account_id
  GROUP BY ALL
)
SELECT txn_date, txn_type, category, account_type, n AS total_transactions,
       CAST(vol AS DECIMAL(25,2)) AS total_volume, CAST(vol AS DOUBLE) / n AS avg_transaction_amount,
       CAST(mx AS DECIMAL(15,2)) AS max_transaction_amount,
       completed_count, failed_count, flagged_count, international_count,
       CAST(((2 * 10000 * failed_count + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) AS failure_rate_pct,
       CAST(((2 * 10000 * flagged_count + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) AS fraud_rate_pct,
       CAST(sign(rs) * ((2 * abs(rs) + rn) // (2 * nullif(rn, 0))) / 1000.0 AS DECIMAL(4,3)) AS avg_risk_score,
       critical_risk_count, high_risk_count
FROM g
