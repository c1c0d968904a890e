{{objects}},
-- The served fields. A number or flag is cast from its JSON text, so a quoted one gives null.
events AS (
    SELECT
        *,
        doc ->> '$.meta.domain' AS domain,
        try_cast((doc -> '$.performer.user_id')::VARCHAR AS BIGINT) AS user_id,
        doc ->> '$.performer.user_text' AS user_text,
        try_cast((doc -> '$.performer.user_is_bot')::VARCHAR AS BOOLEAN) AS user_is_bot,
        try_cast((doc -> '$.page_id')::VARCHAR AS BIGINT) AS page_id,
        doc ->> '$.page_title' AS page_title,
        CASE
            WHEN regexp_matches(doc ->> '$.rev_timestamp', '[+-]\d\d:\d\d$')
                THEN make_timestamp(epoch_us(try_cast(doc ->> '$.rev_timestamp' AS TIMESTAMPTZ)))
            ELSE try_cast(doc ->> '$.rev_timestamp' AS TIMESTAMP)
        END AS rev_timestamp
    FROM objects
)
