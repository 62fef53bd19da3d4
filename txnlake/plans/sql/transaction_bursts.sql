-- Runs of at least three transactions of an account, each at most ten minutes after the one before.
WITH marked AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER w > INTERVAL 10 MINUTE, true) AS starts
  FROM (SELECT DISTINCT * FROM txns) WHERE created_at IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY created_at, transaction_id)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY account_id ORDER BY created_at, transaction_id ROWS UNBOUNDED PRECEDING) AS burst
  FROM marked
)
SELECT account_id, timezone('UTC', min(created_at)) AS burst_start, timezone('UTC', max(created_at)) AS burst_end,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       count(*) FILTER (status = 'flagged') AS flagged_count, count(DISTINCT location_country) AS country_count
FROM numbered GROUP BY account_id, burst HAVING count(*) >= 3
