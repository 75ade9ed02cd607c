WITH wrong AS MATERIALIZED (SELECT id, status AS repaired FROM (${reconcile_target}))
SELECT * EXCLUDE (last_update_at) FROM (${loadable_documents}) JOIN wrong USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (entry_id, batch_id, loaded_at) FROM (${current_entries}) ANTI JOIN wrong USING (id)
