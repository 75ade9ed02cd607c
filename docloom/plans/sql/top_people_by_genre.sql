WITH counts AS (
    SELECT genre, role, person_id, full_name, count(DISTINCT film_work_id) AS n_films
    FROM person_film_work
    JOIN person p ON p.id = person_id
    JOIN (${film_genres}) g ON g.id = film_work_id
    WHERE role IN ('actor', 'writer')
    GROUP BY ALL
)
SELECT genre, role, row_number() OVER (PARTITION BY genre, role ORDER BY n_films DESC, person_id)::INTEGER AS place,
       person_id, full_name, n_films
FROM counts
QUALIFY place <= 10
