SELECT
    msg_topic,
    msg_partition,
    lag(msg_offset) OVER by_offset + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_records,
    lag(msg_timestamp) OVER by_offset AS before_at,
    msg_timestamp AS after_at
FROM topic_records
WINDOW by_offset AS (PARTITION BY msg_topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_records > 0
