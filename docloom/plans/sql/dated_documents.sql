SELECT * FROM (${film_documents}) WHERE last_update_at > TIMESTAMPTZ '1700-01-01 00:00:00+00'
