WITH second_run AS (
    SELECT * FROM (${continuous_sync})
    WHERE last_update_at > (SELECT coalesce(max(last_update_at), '-infinity') FROM (${dated_documents}))
)
SELECT *, 2 AS run_no FROM second_run
UNION ALL
SELECT *, 1 FROM (${loadable_documents}) WHERE id NOT IN (SELECT id FROM second_run)
