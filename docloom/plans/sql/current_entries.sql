SELECT * FROM loaded_movies QUALIFY entry_id = max(entry_id) OVER (PARTITION BY id)
