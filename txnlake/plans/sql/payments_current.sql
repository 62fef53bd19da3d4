-- Payments after applying their change topic.
WITH m AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, decode(value) AS v
  FROM cdc_messages WHERE value IS NOT NULL
), o AS (
  SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_obj FROM m
), r AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN json_type(v, '$.payload') = 'OBJECT' AND json_exists(v, '$.schema')
              THEN json_extract(v, '$.payload') ELSE v END AS row
  FROM o WHERE is_obj
), p AS (
  SELECT kafka_offset, TRY_CAST(json_extract_string(row, '$.payment_id') AS BIGINT) AS payment_id,
         TRY_CAST(json_extract_string(row, '$.from_account') AS BIGINT) AS from_account, TRY_CAST(json_extract_string(row, '$.to_account') AS BIGINT) AS to_account,
         TRY_CAST(json_extract_string(row, '$.amount') AS DECIMAL(15,2)) AS amount, json_extract_string(row, '$.payment_method') AS payment_method,
         json_extract_string(row, '$.status') AS status, TRY_CAST(json_extract_string(row, '$.fee') AS DECIMAL(10,2)) AS fee, json_extract_string(row, '$.reference_id') AS reference_id,
         timezone('UTC', TRY_CAST(json_extract_string(row, '$.created_at') AS TIMESTAMPTZ)) AS created_at, timezone('UTC', TRY_CAST(json_extract_string(row, '$.completed_at') AS TIMESTAMPTZ)) AS completed_at,
         json_extract_string(row, '$.__op') AS __op, TRY_CAST(json_extract_string(row, '$.__source_ts_ms') AS BIGINT) AS __source_ts_ms
  FROM r WHERE topic LIKE '%.payments'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __source_ts_ms DESC, kafka_offset DESC) AS rn
    FROM p WHERE __op IN ('c', 'u', 'd', 'r') AND payment_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT payment_id, from_account, to_account, amount, payment_method, status, fee, reference_id, timezone('UTC', created_at) AS created_at, timezone('UTC', completed_at) AS completed_at FROM payments
WHERE payment_id NOT IN (SELECT payment_id FROM latest)
UNION ALL
SELECT payment_id, from_account, to_account, amount, payment_method, status, fee, reference_id, created_at, completed_at FROM latest WHERE __op <> 'd'
