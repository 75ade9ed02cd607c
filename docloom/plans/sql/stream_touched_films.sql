WITH touches AS (
    SELECT id, true AS is_direct, edit_id, committed_at
    FROM catalog_edits
    WHERE entity IN ('film_work', 'genre_film_work', 'person_film_work')
    UNION
    SELECT film_work_id, false, edit_id, committed_at
    FROM catalog_edits JOIN person_film_work ON entity = 'person' AND id = person_id
    UNION
    SELECT film_work_id, false, edit_id, committed_at
    FROM catalog_edits JOIN genre_film_work ON entity = 'genre' AND id = genre_id
)
SELECT id, count(*) FILTER (is_direct) AS n_direct, count(*) FILTER (NOT is_direct) AS n_indirect,
       max(edit_id) AS last_edit_id, max(committed_at) AS last_committed_at
FROM touches
WHERE id IS NOT NULL
GROUP BY id
