SELECT user_id, page_id, page_title
FROM user_table
WHERE user_id IN (SELECT user_id FROM read_requests WHERE endpoint = 'get_pages_created_by_user')
