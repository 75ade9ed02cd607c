WITH rated AS (SELECT id, CASE WHEN rating BETWEEN 0 AND 10 THEN rating END AS rating FROM film_work)
SELECT genre, floor(rating)::INTEGER AS band, count(*) AS n_films, avg(rating) AS mean_rating,
       count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share
FROM rated
LEFT JOIN (${film_genres}) USING (id)
GROUP BY genre, band
