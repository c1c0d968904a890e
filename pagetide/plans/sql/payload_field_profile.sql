WITH {{log_messages}},
{{objects}}
SELECT
    doc ->> '$."$schema"' AS schema_uri,
    field.key AS field_name,
    field.key IN (
        '$schema', 'meta', 'database', 'page_id', 'page_title', 'page_namespace', 'rev_id',
        'rev_timestamp', 'rev_sha1', 'rev_minor_edit', 'rev_len', 'rev_content_model',
        'rev_content_format', 'performer', 'page_is_redirect', 'comment', 'parsedcomment',
        'rev_slots'
    ) AS declared,
    count(*) AS record_count,
    count(*) FILTER (field.type = 'NULL') AS null_count,
    min(seq) AS first_seq
FROM objects, json_each(doc) AS field
GROUP BY ALL
