SELECT DISTINCT seq, meta.id AS event_id, domain, page_id, page_title, rev_timestamp
FROM page_creations
QUALIFY meta.id IS NULL OR seq = min(seq) OVER (PARTITION BY meta.id)
