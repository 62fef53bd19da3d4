-- Unreviewed fraud flags per reason and age band, aged against the newest flag.
WITH f AS (
  SELECT flag_reason, account_id, timezone('UTC', created_at) AS ts,
         (epoch_us((SELECT max(created_at) FROM fraud_flags)) - epoch_us(created_at)) / 86400000000.0 AS age_days
  FROM fraud_flags WHERE NOT coalesce(reviewed, false)
)
SELECT flag_reason,
       CASE WHEN ts IS NULL THEN 'unknown' WHEN age_days < 1 THEN 'under 1 day' WHEN age_days < 7 THEN '1 to 7 days'
            WHEN age_days < 30 THEN '7 to 30 days' ELSE 'over 30 days' END AS age_band,
       count(*) AS open_flags, count(DISTINCT account_id) AS accounts, min(ts) AS oldest_flag
FROM f GROUP BY ALL
