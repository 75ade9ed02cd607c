WITH merged AS MATERIALIZED (${merge_source_edits}),
first_run AS (
    SELECT id, last_update_at,
           CASE WHEN imdb_rating IS NOT NULL AND isfinite(TRY_CAST(imdb_rating AS FLOAT)) IS NOT TRUE THEN 'bad_rating'
                WHEN coalesce(len(actors), 0) + coalesce(len(writers), 0) > 20 THEN 'too_large' END AS first_reason
    FROM (${dated_documents})
),
still_due AS (SELECT id FROM (WITH ${edited_tables} ${dated_documents})),
loaded AS (SELECT * FROM (WITH ${edited_tables} ${loadable_documents}))
SELECT first_run.id, loaded.* EXCLUDE (id), first_reason,
       CASE WHEN loaded.id IS NOT NULL THEN 'loaded'
            WHEN first_run.id IN (FROM still_due) THEN 'refused' ELSE 'withdrawn' END AS outcome,
       (SELECT max(last_update_at) FROM first_run) AS saved_cursor
FROM first_run
LEFT JOIN loaded ON loaded.id = first_run.id
WHERE first_reason IS NOT NULL
