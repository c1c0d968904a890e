-- Each message with its payload, if that is one JSON object.
objects AS (
    SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text::JSON END AS doc
    FROM messages
)
