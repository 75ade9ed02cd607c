WITH changed AS (
    SELECT * FROM (
        SELECT 'film_work' AS entity, id, updated_at FROM film_work
        UNION ALL SELECT 'person', id, updated_at FROM person
        UNION ALL SELECT 'genre', id, updated_at FROM genre
    )
    WHERE updated_at > TIMESTAMPTZ '2023-12-01 00:00:00+00'
), links AS (
    SELECT 'film_work' AS entity, id, id AS film FROM film_work
    UNION SELECT 'person', person_id, film_work_id FROM person_film_work
    UNION SELECT 'genre', genre_id, film_work_id FROM genre_film_work
), causes AS (
    SELECT entity, id, film, count(*) OVER (PARTITION BY film) AS n_causes
    FROM changed
    JOIN links USING (entity, id)
    WHERE film IN (SELECT id FROM film_work)
)
SELECT entity, id, updated_at, count(film) AS n_films, count(film) FILTER (n_causes = 1) AS n_only_cause
FROM changed
LEFT JOIN causes USING (entity, id)
WHERE entity <> 'film_work'
GROUP BY ALL
