WITH places AS (SELECT id, row_number() OVER (ORDER BY last_update_at, id) AS place FROM (${dated_documents}))
SELECT * EXCLUDE (place), least((place - 1) // 100 + 1, 3)::INTEGER AS run_no
FROM (${loadable_documents})
JOIN places USING (id)
