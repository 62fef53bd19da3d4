-- Rows with unreadable change records, and whether a later readable record mended them.
WITH counted AS (
  SELECT topic, msg_key, value, min(kafka_offset) AS moved, arg_min(kafka_ts, kafka_offset) AS seen, decode(any_value(value)) AS v
  FROM cdc_messages
  WHERE value IS NOT NULL AND string_split(topic, '.')[-1] IN ('transactions', 'accounts', 'payments')
  GROUP BY topic, msg_key, value
), judged AS (
  SELECT *, NOT coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS bad FROM counted
)
SELECT string_split(topic, '.')[-1] AS table_name, decode(msg_key) AS row_key, count(*) FILTER (bad) AS unreadable_records,
       timezone('UTC', max(seen) FILTER (bad)) AS last_unreadable,
       NOT coalesce(max(moved) FILTER (NOT bad) > max(moved) FILTER (bad), false) AS is_outdated
FROM judged GROUP BY topic, msg_key HAVING count(*) FILTER (bad) > 0
