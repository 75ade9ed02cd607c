SELECT * EXCLUDE (entry_id, batch_id, loaded_at, n_entries), entry_id, batch_id, loaded_at, n_entries
FROM (${current_entries})
JOIN (SELECT id, count(*) AS n_entries FROM loaded_movies GROUP BY id) USING (id)
