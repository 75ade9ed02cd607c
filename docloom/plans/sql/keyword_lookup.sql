SELECT search_id, id, title, rating AS imdb_rating
FROM saved_searches s
JOIN (${keyword_index}) k ON k.field = s.field AND k.value = s.query_text
JOIN film_work USING (id)
WHERE kind = 'keyword'
