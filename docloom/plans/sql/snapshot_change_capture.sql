WITH before AS (SELECT DISTINCT *, true AS found FROM (${source_rows})),
after AS (SELECT DISTINCT *, true AS found FROM (${merge_source_edits}))
SELECT coalesce(a.entity, b.entity) AS entity, coalesce(a.id, b.id) AS id,
       coalesce(a.linked_id, b.linked_id) AS linked_id, coalesce(a.role, b.role) AS role,
       CASE WHEN b.found IS NULL THEN 'insert' WHEN a.found IS NULL THEN 'delete' ELSE 'update' END AS op,
       a.name, a.description, a.rating, a.updated_at,
       list_where(['description', 'name', 'rating', 'updated_at'], [
           op = 'update' AND a.description IS DISTINCT FROM b.description,
           op = 'update' AND a.name IS DISTINCT FROM b.name,
           op = 'update' AND a.rating IS DISTINCT FROM b.rating,
           op = 'update' AND a.updated_at IS DISTINCT FROM b.updated_at
       ]) AS changed_columns
FROM before b
FULL JOIN after a ON a.entity = b.entity AND a.id IS NOT DISTINCT FROM b.id
    AND a.linked_id IS NOT DISTINCT FROM b.linked_id AND a.role IS NOT DISTINCT FROM b.role
WHERE op <> 'update' OR len(changed_columns) > 0
