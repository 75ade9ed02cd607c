WITH films AS (${film_documents})
SELECT DISTINCT * FROM (
    SELECT 'id' AS field, id AS value, id FROM films
    UNION ALL SELECT 'genre', unnest(genre), id FROM films
    UNION ALL SELECT 'title.raw', title, id FROM films
    UNION ALL SELECT 'actors.id', unnest(actors).id, id FROM films
    UNION ALL SELECT 'writers.id', unnest(writers).id, id FROM films
)
WHERE value IS NOT NULL
