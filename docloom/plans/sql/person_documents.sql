WITH credits AS (
    SELECT person_id, role, f.* FROM person_film_work JOIN film_work f ON f.id = film_work_id
), summary AS (
    SELECT person_id AS id, list(DISTINCT role ORDER BY role) FILTER (role IS NOT NULL) AS roles,
           count(DISTINCT credits.id) AS n_films, max(updated_at) AS films_updated_at
    FROM credits
    GROUP BY person_id
), best AS (
    SELECT person_id, list({'id': id, 'title': title, 'rating': rating} ORDER BY rating DESC, id)[:10] AS best_films
    FROM (SELECT DISTINCT * EXCLUDE (role) FROM credits WHERE rating BETWEEN 0 AND 10)
    GROUP BY person_id
)
SELECT id, full_name, roles, coalesce(n_films, 0) AS n_films, best_films,
       greatest(updated_at, films_updated_at) AS last_update_at
FROM person
LEFT JOIN summary USING (id)
LEFT JOIN best ON person_id = id
