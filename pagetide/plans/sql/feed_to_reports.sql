WITH messages AS (SELECT seq, data AS text FROM feed_records WHERE event = 'message'),
{{events}},
written AS ({{latest_writes}}),
page_rows AS (SELECT * FROM written WHERE table_name = 'page_time_table'),
user_rows AS (SELECT * FROM written WHERE table_name = 'user_time_table'),
{{report_entries}}
SELECT report, start_hour, end_hour, domain, user_id, created_pages FROM entries
