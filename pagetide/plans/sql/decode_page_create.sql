WITH {{log_messages}},
{{events}}
SELECT
    seq,
    doc ->> '$."$schema"' AS schema_uri,
    doc ->> '$.meta.uri' AS meta_uri,
    doc ->> '$.meta.request_id' AS meta_request_id,
    doc ->> '$.meta.id' AS meta_id,
    doc ->> '$.meta.dt' AS meta_dt,
    domain,
    doc ->> '$.meta.stream' AS meta_stream,
    doc ->> '$.meta.topic' AS meta_topic,
    try_cast((doc -> '$.meta.partition')::VARCHAR AS INT) AS meta_partition,
    try_cast((doc -> '$.meta.offset')::VARCHAR AS BIGINT) AS meta_offset,
    doc ->> '$.database' AS database,
    page_id,
    page_title,
    try_cast((doc -> '$.page_namespace')::VARCHAR AS INT) AS page_namespace,
    try_cast((doc -> '$.rev_id')::VARCHAR AS BIGINT) AS rev_id,
    rev_timestamp,
    doc ->> '$.rev_sha1' AS rev_sha1,
    try_cast((doc -> '$.rev_minor_edit')::VARCHAR AS BOOLEAN) AS rev_minor_edit,
    try_cast((doc -> '$.rev_len')::VARCHAR AS INT) AS rev_len,
    doc ->> '$.rev_content_model' AS rev_content_model,
    doc ->> '$.rev_content_format' AS rev_content_format,
    user_text,
    try_cast(doc -> '$.performer.user_groups' AS VARCHAR[]) AS user_groups,
    user_is_bot,
    user_id,
    doc ->> '$.performer.user_registration_dt' AS user_registration_dt,
    try_cast((doc -> '$.performer.user_edit_count')::VARCHAR AS INT) AS user_edit_count,
    try_cast((doc -> '$.page_is_redirect')::VARCHAR AS BOOLEAN) AS page_is_redirect,
    doc ->> '$.comment' AS comment,
    doc ->> '$.parsedcomment' AS parsedcomment,
    doc ->> '$.rev_slots.main.rev_slot_content_model' AS rev_slot_content_model,
    doc ->> '$.rev_slots.main.rev_slot_sha1' AS rev_slot_sha1,
    try_cast((doc -> '$.rev_slots.main.rev_slot_size')::VARCHAR AS INT) AS rev_slot_size,
    try_cast((doc -> '$.rev_slots.main.rev_slot_origin_rev_id')::VARCHAR AS BIGINT)
        AS rev_slot_origin_rev_id
FROM events
