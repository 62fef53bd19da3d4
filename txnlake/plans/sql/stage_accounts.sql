-- Staged accounts: money rounded to cents, a missing credit limit is 0.
SELECT account_id, user_id, full_name, email, account_type,
       CAST(round(balance, 2) AS DECIMAL(15,2)) AS balance,
       CAST(coalesce(round(credit_limit, 2), 0) AS DECIMAL(15,2)) AS credit_limit,
       currency, status, country,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM accounts WHERE account_id IS NOT NULL
