WITH {{stored_rows}},
{{report_entries}}
SELECT report, start_hour, end_hour, domain, user_id, created_pages, user_name, page_titles
FROM entries
WHERE end_hour = TIMESTAMP '2025-03-07 15:00:00'
