messages AS (SELECT *, try(decode(msg_value)) AS text FROM topic_records)
