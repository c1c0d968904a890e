WITH {{log_messages}},
{{events}}
SELECT
    seq,
    msg_partition,
    msg_offset,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN page_id IS NULL THEN 'no_page_id'
        WHEN domain IS NULL THEN 'no_domain'
        WHEN rev_timestamp IS NULL THEN 'no_timestamp'
        WHEN user_id IS NOT NULL AND user_text IS NULL THEN 'no_user_text'
    END AS reason
FROM events
WHERE reason IS NOT NULL
