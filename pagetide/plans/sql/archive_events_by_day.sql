WITH {{log_messages}},
{{events}}
SELECT
    rev_timestamp::DATE AS rev_date,
    domain,
    count(*) AS event_count,
    coalesce(sum(try_cast((doc -> '$.rev_len')::VARCHAR AS INT)), 0)::BIGINT AS total_bytes,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM events
WHERE page_id IS NOT NULL
GROUP BY ALL
