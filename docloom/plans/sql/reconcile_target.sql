SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'missing' WHEN b.id IS NULL THEN 'orphan' ELSE 'stale' END AS status,
       CASE WHEN a.id = b.id THEN ${differing_fields} ELSE [] END AS differing_fields,
       a.entry_id
FROM (${current_entries}) a
FULL JOIN (${loadable_documents}) b ON a.id = b.id
WHERE status <> 'stale' OR len(differing_fields) > 0
