WITH page AS (
    SELECT * FROM (${film_documents})
    WHERE last_update_at > TIMESTAMPTZ '2023-12-01 00:00:00+00'
    ORDER BY last_update_at, id
    LIMIT 100
)
SELECT *, row_number() OVER (ORDER BY last_update_at, id)::INTEGER AS place,
       max(last_update_at) OVER () AS next_cursor,
       first_value(id) OVER (ORDER BY last_update_at DESC, id DESC) AS next_cursor_id
FROM page
