SELECT seq, data AS message, strlen(data)::INT AS size_bytes
FROM feed_records
WHERE event = 'message' AND data <> ''
