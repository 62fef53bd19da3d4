-- Risk per merchant over both transaction tables; case and blanks of names don't matter.
WITH staged AS (
  SELECT * FROM (SELECT DISTINCT * FROM txns) UNION ALL SELECT * FROM card_txns
), named AS (
  SELECT coalesce(nullif(lower(trim(regexp_replace(merchant, ' +', ' ', 'g'), ' ')), ''), 'unknown') AS merchant,
         CAST(risk_score * 1000 AS BIGINT) AS risk, coalesce(lower(status) = 'flagged', false) AS flagged,
         coalesce(is_international, false) AS intl
  FROM staged
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND amount < 1000000
), sums AS (
  SELECT merchant, count(*) AS n, CAST(sum(risk) AS BIGINT) AS risk, count(risk) AS rated,
         count(*) FILTER (flagged) AS flagged, count(*) FILTER (intl) AS intl
  FROM named GROUP BY merchant
)
SELECT merchant, n AS total_transactions,
       CAST(CASE WHEN rated > 0 THEN (2 * risk + rated) // (2 * rated) END AS DECIMAL(18,0)) * 0.001 AS avg_risk_score,
       CAST((20000 * flagged + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS flagged_pct,
       CAST((20000 * intl + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS international_pct
FROM sums
