-- Accounts upserted from their change topic; updated accounts stamped 2024-04-01 00:00 UTC.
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
), c AS (
  SELECT kafka_offset, TRY_CAST(json_extract_string(row, '$.account_id') AS BIGINT) AS account_id, TRY_CAST(json_extract_string(row, '$.user_id') AS BIGINT) AS user_id,
         json_extract_string(row, '$.full_name') AS full_name, json_extract_string(row, '$.email') AS email, json_extract_string(row, '$.account_type') AS account_type,
         TRY_CAST(json_extract_string(row, '$.balance') AS DECIMAL(15,2)) AS balance, TRY_CAST(json_extract_string(row, '$.credit_limit') AS DECIMAL(15,2)) AS credit_limit,
         json_extract_string(row, '$.currency') AS currency, json_extract_string(row, '$.status') AS status, json_extract_string(row, '$.country') AS country,
         timezone('UTC', TRY_CAST(json_extract_string(row, '$.created_at') AS TIMESTAMPTZ)) AS created_at, timezone('UTC', TRY_CAST(json_extract_string(row, '$.updated_at') AS TIMESTAMPTZ)) AS updated_at,
         json_extract_string(row, '$.__op') AS __op, TRY_CAST(json_extract_string(row, '$.__source_ts_ms') AS BIGINT) AS __source_ts_ms
  FROM r WHERE topic LIKE '%.accounts'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY __source_ts_ms DESC, kafka_offset DESC) AS rn
    FROM c WHERE __op IN ('c', 'u', 'r') AND account_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT account_id, user_id, full_name, email, account_type, balance, credit_limit, currency, status, country, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM latest)
UNION ALL
SELECT l.account_id, l.user_id, l.full_name, l.email, l.account_type, l.balance, l.credit_limit, l.currency, l.status, l.country, l.created_at,
       CASE WHEN l.account_id IN (SELECT account_id FROM accounts) THEN TIMESTAMP '2024-04-01 00:00:00' ELSE l.updated_at END
FROM latest l
