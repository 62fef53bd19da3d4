-- Transactions that a change made risky, with the holder's name as known when the change arrived, or when the account did.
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
), t AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, row,
         TRY_CAST(json_extract_string(row, '$.transaction_id') AS BIGINT) AS transaction_id,
         TRY_CAST(json_extract_string(row, '$.account_id') AS BIGINT) AS account_id,
         json_extract_string(row, '$.txn_type') AS txn_type,
         TRY_CAST(json_extract_string(row, '$.amount') AS DECIMAL(15,2)) AS amount,
         json_extract_string(row, '$.merchant') AS merchant, json_extract_string(row, '$.merchant_category') AS merchant_category, json_extract_string(row, '$.category') AS category,
         json_extract_string(row, '$.status') AS status,
         TRY_CAST(json_extract_string(row, '$.risk_score') AS DECIMAL(4,3)) AS risk_score,
         json_extract_string(row, '$.ip_address') AS ip_address, json_extract_string(row, '$.device_type') AS device_type,
         json_extract_string(row, '$.location_city') AS location_city, json_extract_string(row, '$.location_country') AS location_country,
         TRY_CAST(json_extract(row, '$.is_international') AS BOOLEAN) AS is_international,
         json_extract_string(row, '$.created_at') AS created_at,
         json_extract_string(row, '$.device_fingerprint') AS device_fingerprint, json_extract_string(row, '$.txn_channel') AS txn_channel,
         json_extract_string(row, '$.__op') AS __op, TRY_CAST(json_extract_string(row, '$.__source_ts_ms') AS BIGINT) AS __source_ts_ms
  FROM r WHERE topic LIKE '%.transactions'
), c AS (
  SELECT TRY_CAST(json_extract_string(row, '$.account_id') AS BIGINT) AS account_id, json_extract_string(row, '$.full_name') AS full_name,
         TRY_CAST(json_extract_string(row, '$.__source_ts_ms') AS BIGINT) AS ms, kafka_offset, kafka_ts
  FROM r WHERE topic LIKE '%.accounts' AND json_extract_string(row, '$.__op') IN ('c', 'u', 'r')
), versions AS (
  SELECT account_id, full_name, -1 AS ms, -1 AS kafka_offset, TIMESTAMPTZ '1970-01-01' AS kafka_ts FROM accounts
  UNION ALL SELECT * FROM c WHERE account_id IS NOT NULL
), alerting AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_offset) AS rn FROM t
    WHERE __op IN ('c', 'u', 'r') AND transaction_id IS NOT NULL AND account_id IN (SELECT account_id FROM versions)
      AND (coalesce(risk_score >= 0.85, false) OR coalesce(amount >= 5000 AND risk_score >= 0.6, false) OR coalesce(status = 'flagged', false))
  ) WHERE rn = 1
), named AS (
  SELECT a.transaction_id, v.full_name,
         row_number() OVER (PARTITION BY a.transaction_id ORDER BY v.kafka_ts <= a.kafka_ts DESC,
           CASE WHEN v.kafka_ts <= a.kafka_ts THEN -v.ms END, CASE WHEN v.kafka_ts <= a.kafka_ts THEN -v.kafka_offset END, v.kafka_ts) AS rn
  FROM alerting a JOIN versions v USING (account_id)
)
SELECT a.transaction_id, a.account_id, n.full_name, a.txn_type, a.amount, a.merchant, a.status, a.risk_score, a.is_international,
       a.location_city, a.location_country, a.device_type, timezone('UTC', TRY_CAST(a.created_at AS TIMESTAMPTZ)) AS created_at,
       a.__source_ts_ms AS commit_ms
FROM alerting a JOIN named n ON n.transaction_id = a.transaction_id AND n.rn = 1
