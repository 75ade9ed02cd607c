WITH edited AS (${merge_source_edits}), credits AS (
    SELECT DISTINCT l.id, p.id AS person_id, p.name
    FROM edited l
    LEFT JOIN edited p ON p.entity = 'person' AND p.id = l.linked_id
    WHERE l.entity = 'person_film_work' AND l.role = 'director'
), nested AS (
    SELECT id, list({'id': person_id, 'name': name} ORDER BY person_id NULLS LAST) AS directors
    FROM credits
    GROUP BY id
)
SELECT * EXCLUDE (last_update_at), last_update_at, id IN (SELECT id FROM loaded_movies) AS was_loaded
FROM (${continuous_sync})
LEFT JOIN nested USING (id)
