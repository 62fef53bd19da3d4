-- Audit of the raw change table (every transactions-topic record with a value).
WITH m AS (
  SELECT kafka_partition, kafka_offset, decode(value) AS v FROM cdc_messages
  WHERE value IS NOT NULL AND topic LIKE '%.transactions'
), o AS (
  SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_obj FROM m
), b AS (
  SELECT NOT is_obj AS is_corrupt,
         CASE WHEN is_obj THEN CASE WHEN json_type(v, '$.payload') = 'OBJECT' AND json_exists(v, '$.schema')
              THEN json_extract(v, '$.payload') ELSE v END END AS row
  FROM o
), t AS (
  SELECT is_corrupt,
         TRY_CAST(json_extract_string(row, '$.transaction_id') AS BIGINT) AS transaction_id,
         TRY_CAST(json_extract_string(row, '$.account_id') AS BIGINT) AS account_id,
         json_extract_string(row, '$.txn_type') AS txn_type,
         TRY_CAST(json_extract_string(row, '$.amount') AS DECIMAL(15,2)) AS amount,
         json_extract_string(row, '$.merchant') AS merchant, json_extract_string(row, '$.merchant_category') AS merchant_category,
         json_extract_string(row, '$.category') AS category, json_extract_string(row, '$.status') AS status,
         TRY_CAST(json_extract_string(row, '$.risk_score') AS DECIMAL(4,3)) AS risk_score,
         json_extract_string(row, '$.ip_address') AS ip_address, json_extract_string(row, '$.device_type') AS device_type,
         json_extract_string(row, '$.location_city') AS location_city, json_extract_string(row, '$.location_country') AS location_country,
         TRY_CAST(json_extract(row, '$.is_international') AS BOOLEAN) AS is_international,
         json_extract_string(row, '$.created_at') AS created_at,
         json_extract_string(row, '$.__op') AS __op, TRY_CAST(json_extract_string(row, '$.__source_ts_ms') AS BIGINT) AS __source_ts_ms
  FROM b
)
SELECT true AS has_cdc_columns, count(*) AS total_rows,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE __op = 'd') AS delete_count,
       max(__source_ts_ms) AS newest_commit_ms
FROM t
