WITH films AS (
    SELECT list_distinct(genre) AS names, CASE WHEN imdb_rating BETWEEN 0 AND 10 THEN imdb_rating END AS rating
    FROM (${current_entries})
)
SELECT genre, count(*) AS n_films, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM (SELECT unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS genre, rating FROM films)
GROUP BY genre
