WITH filters AS (
    SELECT search_id, query_text,
           coalesce(TRY_CAST(min_rating AS FLOAT), min_rating, '-infinity') AS low,
           coalesce(TRY_CAST(max_rating AS FLOAT), max_rating, 'infinity') AS high
    FROM saved_searches
    WHERE kind = 'browse'
), films AS (
    SELECT id, title, TRY_CAST(rating AS FLOAT) AS imdb_rating, list(genre) AS genres
    FROM film_work
    LEFT JOIN (${film_genres}) USING (id)
    GROUP BY ALL
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY imdb_rating DESC, title NULLS LAST, id)::INTEGER AS place,
       id, title, imdb_rating, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM filters
JOIN films ON imdb_rating BETWEEN low AND high AND (query_text IS NULL OR list_contains(genres, query_text))
WHERE isfinite(imdb_rating) AND NOT isnan(high)
QUALIFY place <= 50
