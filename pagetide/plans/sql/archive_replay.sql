-- A replay gives exactly what ingesting the log gives.
WITH {{log_messages}},
{{events}}
SELECT table_name, domain, user_id, user_text, page_id, rev_timestamp, page_title, user_is_bot
FROM ({{latest_writes}})
