WITH stamps AS (
    SELECT id, 1 AS precedence, 'film_work' AS cause, id AS cause_id, updated_at FROM film_work
    UNION ALL
    SELECT film_work_id, 2, 'person', id, updated_at FROM person_film_work JOIN person ON id = person_id
    UNION ALL
    SELECT film_work_id, 3, 'genre', id, updated_at FROM genre_film_work JOIN genre ON id = genre_id
)
SELECT id,
       max(updated_at) FILTER (precedence = 1) AS film_updated_at,
       max(updated_at) FILTER (precedence = 2) AS people_updated_at,
       max(updated_at) FILTER (precedence = 3) AS genres_updated_at,
       max(updated_at) AS last_update_at,
       first(cause ORDER BY updated_at DESC, precedence) FILTER (updated_at IS NOT NULL) AS cause,
       first(cause_id ORDER BY updated_at DESC, precedence, cause_id) FILTER (updated_at IS NOT NULL) AS cause_id
FROM stamps
WHERE id IN (SELECT id FROM film_work)
GROUP BY id
