-- Every version of every account with the time in which it held.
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
), sent AS (
SELECT kafka_partition, kafka_offset,
       TRY_CAST(json_extract_string(row, '$.account_id') AS BIGINT) AS account_id, TRY_CAST(json_extract_string(row, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(row, '$.full_name') AS full_name, json_extract_string(row, '$.email') AS email, json_extract_string(row, '$.account_type') AS account_type,
       TRY_CAST(json_extract_string(row, '$.balance') AS DECIMAL(15,2)) AS balance, TRY_CAST(json_extract_string(row, '$.credit_limit') AS DECIMAL(15,2)) AS credit_limit,
       json_extract_string(row, '$.currency') AS currency, json_extract_string(row, '$.status') AS status, json_extract_string(row, '$.country') AS country,
       timezone('UTC', TRY_CAST(json_extract_string(row, '$.created_at') AS TIMESTAMPTZ)) AS created_at, timezone('UTC', TRY_CAST(json_extract_string(row, '$.updated_at') AS TIMESTAMPTZ)) AS updated_at,
       json_extract_string(row, '$.__op') AS __op, TRY_CAST(json_extract_string(row, '$.__source_ts_ms') AS BIGINT) AS __source_ts_ms
FROM r WHERE topic LIKE '%.accounts'
), steps AS (
  SELECT account_id, NULL::BIGINT AS moved, 'r' AS op, user_id, full_name, email, account_type, balance, credit_limit, currency, status, country,
         timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
  FROM accounts
  UNION ALL
  SELECT account_id, __source_ts_ms, __op, user_id, full_name, email, account_type, balance, credit_limit, currency, status, country, created_at, updated_at
  FROM sent
  WHERE account_id IS NOT NULL AND __source_ts_ms IS NOT NULL AND __op IN ('c', 'u', 'r', 'd')
  QUALIFY row_number() OVER (PARTITION BY account_id, __source_ts_ms ORDER BY kafka_offset DESC) = 1
), timed AS (
  SELECT *, lead(moved) OVER (PARTITION BY account_id ORDER BY moved NULLS FIRST) AS until FROM steps
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY moved NULLS FIRST) AS version_no,
       user_id, full_name, email, account_type, balance, credit_limit, currency, status, country, created_at, updated_at,
       make_timestamp(moved * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to, until IS NULL AS is_current
FROM timed WHERE op <> 'd'
