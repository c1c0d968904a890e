WITH {{stored_rows}},
{{report_entries}}
SELECT start_hour, user_id, unnest(page_titles) AS page_title
FROM entries
WHERE report = 'user_stats'
