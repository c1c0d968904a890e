-- The last event of each key of each serving table.
SELECT 'domain_table' AS table_name, seq, domain, page_id
FROM events
WHERE domain IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain, page_id ORDER BY seq DESC) = 1
UNION ALL BY NAME
SELECT 'user_table' AS table_name, seq, user_id, page_id, page_title
FROM events
WHERE user_id IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY seq DESC) = 1
UNION ALL BY NAME
SELECT 'user_time_table' AS table_name, seq, rev_timestamp, user_id, user_text, page_id, page_title
FROM events
WHERE rev_timestamp IS NOT NULL AND user_id IS NOT NULL AND user_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rev_timestamp, user_id, user_text ORDER BY seq DESC) = 1
UNION ALL BY NAME
SELECT 'page_table' AS table_name, seq, page_id, page_title
FROM events
WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY seq DESC) = 1
UNION ALL BY NAME
SELECT 'page_time_table' AS table_name, seq, rev_timestamp, page_id, domain, user_is_bot
FROM events
WHERE rev_timestamp IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rev_timestamp, page_id ORDER BY seq DESC) = 1
