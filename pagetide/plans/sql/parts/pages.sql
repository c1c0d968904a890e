-- The latest event of each page.
pages AS (
    SELECT * FROM page_creations
    WHERE domain IS NOT NULL AND page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, page_id ORDER BY seq DESC) = 1
)
