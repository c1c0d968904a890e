SELECT user_id, user_text, count(page_id) AS created_pages_count
FROM user_time_table
WHERE rev_timestamp BETWEEN TIMESTAMP '2025-03-07' AND TIMESTAMP '2025-03-08'
GROUP BY ALL
