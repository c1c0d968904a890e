WITH {{stored_rows}},
{{report_entries}}
SELECT start_hour, end_hour, place, user_id, user_name, created_pages, page_titles
FROM entries
WHERE report = 'user_stats'
