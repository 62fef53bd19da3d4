-- Fields in change messages that the declared schema of their table lacks.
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
), k AS (
  SELECT string_split(topic, '.')[-1] AS table_name, kafka_ts, unnest(json_keys(row)) AS field_name
  FROM r WHERE string_split(topic, '.')[-1] IN ('transactions', 'accounts', 'payments')
)
SELECT table_name, field_name, count(*) AS message_count, timezone('UTC', min(kafka_ts)) AS first_seen,
       timezone('UTC', max(kafka_ts)) AS last_seen
FROM k WHERE NOT list_contains(CASE table_name
      WHEN 'transactions' THEN ['transaction_id', 'account_id', 'txn_type', 'amount', 'merchant', 'merchant_category', 'category', 'status', 'risk_score', 'ip_address', 'device_type', 'location_city', 'location_country', 'is_international', 'created_at', '__op', '__source_ts_ms', '__table', '__db', '__deleted']
      WHEN 'accounts' THEN ['account_id', 'user_id', 'full_name', 'email', 'account_type', 'balance', 'credit_limit', 'currency', 'status', 'country', 'created_at', 'updated_at', '__op', '__source_ts_ms', '__table', '__db', '__deleted']
      WHEN 'payments' THEN ['payment_id', 'from_account', 'to_account', 'amount', 'payment_method', 'status', 'fee', 'reference_id', 'created_at', 'completed_at', '__op', '__source_ts_ms', '__table', '__db', '__deleted']
    END, field_name)
GROUP BY table_name, field_name
