WITH {{log_messages}},
{{events}},
versions AS (
    SELECT false AS is_stored, * FROM ({{latest_writes}})
    UNION ALL BY NAME SELECT true AS is_stored, 'domain_table' AS table_name, * FROM domain_table
    UNION ALL BY NAME SELECT true AS is_stored, 'user_table' AS table_name, * FROM user_table
    UNION ALL BY NAME SELECT true AS is_stored, 'page_table' AS table_name, * FROM page_table
    UNION ALL BY NAME
    SELECT true AS is_stored, 'user_time_table' AS table_name, * FROM user_time_table
    UNION ALL BY NAME
    SELECT true AS is_stored, 'page_time_table' AS table_name, * FROM page_time_table
),
keys AS (
    SELECT
        table_name,
        bool_or(is_stored) AS was_stored,
        count(DISTINCT (domain, page_id, page_title, user_is_bot)) AS variants
    FROM versions
    GROUP BY
        table_name,
        rev_timestamp,
        user_id,
        user_text,
        if(table_name = 'domain_table', domain, NULL),
        if(table_name = 'user_time_table', NULL, page_id)
)
SELECT
    table_name,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (NOT was_stored) AS rows_inserted,
    count(*) FILTER (variants > 1) AS rows_changed,
    count(variants) AS rows_after
FROM unnest(['domain_table', 'user_table', 'user_time_table', 'page_table', 'page_time_table'])
    AS names (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
