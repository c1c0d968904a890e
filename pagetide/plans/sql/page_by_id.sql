SELECT request_id, page_id, page_title
FROM read_requests JOIN page_table USING (page_id)
WHERE endpoint = 'get_page_by_id'
