SELECT * FROM (${dated_documents}) WHERE imdb_rating IS NULL OR isfinite(TRY_CAST(imdb_rating AS FLOAT))
