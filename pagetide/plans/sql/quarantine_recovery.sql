WITH {{log_messages}},
{{events}},
repaired AS (
    SELECT * REPLACE (
        coalesce(
            page_id,
            try_cast(regexp_extract((doc -> '$.page_id')::VARCHAR, '^"([0-9]{1,18})"$', 1) AS BIGINT)
        ) AS page_id
    )
    FROM events
),
as_sent AS ({{latest_writes}}),
as_repaired AS (
    WITH events AS (SELECT * FROM repaired)
    {{latest_writes}}
),
states AS (
    SELECT
        *,
        (
            table_name, user_id, user_text, rev_timestamp,
            if(table_name = 'domain_table', domain, NULL),
            if(table_name = 'user_time_table', NULL, page_id)
        ) AS key,
        (domain, page_id, page_title, user_is_bot) AS content
    FROM (SELECT false AS is_new, * FROM as_sent UNION ALL SELECT true, * FROM as_repaired)
)
SELECT
    table_name, domain, user_id, user_text, page_id, rev_timestamp, page_title, user_is_bot, seq,
    if(count(*) OVER of_key = 1, 'inserted', 'updated') AS outcome
FROM states
WINDOW of_key AS (PARTITION BY key ORDER BY is_new)
QUALIFY is_new AND content IS DISTINCT FROM lag(content) OVER of_key
