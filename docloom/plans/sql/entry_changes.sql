WITH entries AS (
    SELECT *, lag(entry_id) OVER film AS previous_id, lead(entry_id) OVER film IS NULL AS is_current
    FROM loaded_movies
    WINDOW film AS (PARTITION BY id ORDER BY entry_id)
)
SELECT b.id, b.entry_id, b.batch_id, b.loaded_at, b.is_current, a.id IS NULL AS is_new,
       CASE WHEN a.id IS NULL THEN [] ELSE ${differing_fields} END AS changed_fields
FROM entries b
LEFT JOIN loaded_movies a ON a.entry_id = b.previous_id
