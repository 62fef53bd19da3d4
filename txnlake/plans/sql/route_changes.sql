-- Records of subscribed tables, named by the last part of their topic.
SELECT string_split(topic, '.')[-1] AS table_name, topic, kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts
FROM cdc_messages WHERE string_split(topic, '.')[-1] IN ('transactions', 'accounts', 'payments')
