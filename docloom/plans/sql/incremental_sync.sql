WITH start AS (
    SELECT coalesce(max(cursor_at), TIMESTAMPTZ '1700-01-01 00:00:00+00') AS cursor_at
    FROM (${saved_cursors})
    WHERE job_name = 'movies'
), loaded AS (
    SELECT * EXCLUDE (last_update_at) FROM (${loadable_documents}) WHERE last_update_at > (FROM start)
), target AS (
    SELECT *, CASE WHEN id IN (SELECT id FROM loaded_movies) THEN 'updated' ELSE 'inserted' END AS action
    FROM loaded
    UNION ALL BY NAME
    SELECT * EXCLUDE (entry_id, batch_id, loaded_at), 'kept' AS action
    FROM (${current_entries})
    WHERE id NOT IN (SELECT id FROM loaded)
)
SELECT *, greatest((FROM start), (SELECT max(last_update_at) FROM (${film_documents}))) AS saved_cursor FROM target
