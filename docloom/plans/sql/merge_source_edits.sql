WITH given AS (${source_rows}), edits AS (
    SELECT entity, id,
           CASE WHEN entity IN ('genre_film_work', 'person_film_work') THEN linked_id END AS linked_id,
           CASE WHEN entity = 'person_film_work' THEN role END AS role,
           CASE WHEN entity IN ('film_work', 'genre', 'person') THEN name END AS name,
           CASE WHEN entity = 'film_work' THEN description END AS description,
           CASE WHEN entity = 'film_work' THEN rating END AS rating,
           CASE WHEN entity IN ('film_work', 'genre', 'person') THEN updated_at END AS updated_at,
           edit_id, op
    FROM (SELECT DISTINCT * FROM catalog_edits)
    WHERE entity IN ('film_work', 'genre', 'person', 'genre_film_work', 'person_film_work')
)
SELECT * EXCLUDE (edit_id, op)
FROM (FROM given UNION ALL BY NAME FROM edits)
QUALIFY edit_id IS NOT DISTINCT FROM max(edit_id) OVER (PARTITION BY entity, id, linked_id, role)
    AND op IS DISTINCT FROM 'delete'
