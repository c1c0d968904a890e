SELECT
    user_id,
    page_id,
    seq,
    page_title,
    if(arrived_at < TIMESTAMP '2025-03-08', 'snapshot', 'log') AS held_in
FROM page_creations
WHERE user_id IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY seq DESC) = 1
