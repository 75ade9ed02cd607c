WITH genres AS (
    SELECT f.id, list(DISTINCT g.name ORDER BY g.name NULLS LAST) AS genre, max(g.updated_at) AS updated_at
    FROM film_work f
    LEFT JOIN genre_film_work l ON l.film_work_id = f.id
    LEFT JOIN genre g ON g.id = l.genre_id
    GROUP BY f.id
), credits AS (
    SELECT DISTINCT l.film_work_id, l.role, p.id, p.full_name AS name, p.updated_at
    FROM person_film_work l
    LEFT JOIN person p ON p.id = l.person_id
), roles AS (
    SELECT film_work_id, role, max(updated_at) AS updated_at,
           list(DISTINCT name ORDER BY name NULLS LAST) AS names,
           list({'id': id, 'name': name} ORDER BY id NULLS LAST) AS objects
    FROM credits
    GROUP BY ALL
), people AS (
    SELECT film_work_id AS id, max(updated_at) AS updated_at,
           any_value(names) FILTER (role = 'director') AS director,
           any_value(names) FILTER (role = 'actor') AS actors_names,
           any_value(names) FILTER (role = 'writer') AS writers_names,
           any_value(objects) FILTER (role = 'actor') AS actors,
           any_value(objects) FILTER (role = 'writer') AS writers
    FROM roles
    GROUP BY ALL
)
SELECT id, rating AS imdb_rating, genre, title, description, director, actors_names, writers_names, actors, writers,
       greatest(f.updated_at, genres.updated_at, people.updated_at) AS last_update_at
FROM film_work f
JOIN genres USING (id)
LEFT JOIN people USING (id)
