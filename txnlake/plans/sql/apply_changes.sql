-- Transactions after merging every captured change (newest change per id decides).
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
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY __source_ts_ms DESC, kafka_offset DESC) AS rn
    FROM t WHERE __op IN ('c', 'u', 'd', 'r') AND transaction_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT transaction_id, account_id, txn_type, amount, merchant, merchant_category, category, status, risk_score, ip_address, device_type, location_city, location_country, is_international, timezone('UTC', created_at) AS created_at FROM (SELECT DISTINCT * FROM txns)
WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
SELECT transaction_id, account_id, txn_type, amount, merchant, merchant_category, category, status, risk_score, ip_address, device_type, location_city, location_country, is_international, timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS created_at FROM latest WHERE __op <> 'd'
