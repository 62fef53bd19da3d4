-- Share of the trailing five minutes (before newest + 30 s) without a risk score.
SELECT window_rows, null_rate_pct, null_rate_pct > 10 AS fired FROM (
  SELECT count(*) AS window_rows,
         coalesce(100.0 * count(*) FILTER (WHERE risk_score IS NULL) / nullif(count(*), 0), 0.0) AS null_rate_pct
  FROM (SELECT DISTINCT * FROM txns)
  WHERE created_at > (SELECT max(created_at) FROM txns) + INTERVAL 30 SECOND - INTERVAL 300 SECOND)
