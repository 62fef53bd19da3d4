-- Money sent and received per account from the payments table.
WITH legs AS (
  SELECT from_account AS account_id, 'out' AS dir, amount, fee, status, from_account = to_account AS self FROM payments
  UNION ALL
  SELECT to_account, 'in', amount, fee, status, from_account = to_account FROM payments
), g AS (
  SELECT account_id,
         count(*) FILTER (WHERE dir = 'out') AS sent_count,
         CAST(coalesce(sum(amount) FILTER (WHERE dir = 'out'), 0) AS DECIMAL(25,2)) AS sent_amount,
         count(*) FILTER (WHERE dir = 'in') AS received_count,
         CAST(coalesce(sum(amount) FILTER (WHERE dir = 'in'), 0) AS DECIMAL(25,2)) AS received_amount,
         CAST(coalesce(sum(fee) FILTER (WHERE dir = 'out'), 0) AS DECIMAL(25,2)) AS fees_paid,
         count(*) FILTER (WHERE dir = 'out' AND status = 'failed') AS failed_sent,
         count(*) FILTER (WHERE dir = 'out' AND self) AS self_payments
  FROM legs WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT g.*, account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) AS known_account FROM g
