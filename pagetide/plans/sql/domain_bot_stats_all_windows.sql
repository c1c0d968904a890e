WITH {{stored_rows}},
{{report_entries}}
SELECT start_hour, end_hour, statistics FROM domain_reports WHERE report = 'domain_bot_stats'
