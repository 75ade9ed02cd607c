SELECT 'film_work' AS entity, id, NULL::VARCHAR AS linked_id, NULL::VARCHAR AS role,
       title AS name, description, rating, updated_at
FROM film_work
UNION ALL BY NAME SELECT 'genre' AS entity, id, name, updated_at FROM genre
UNION ALL BY NAME SELECT 'person' AS entity, id, full_name AS name, updated_at FROM person
UNION ALL BY NAME
SELECT 'genre_film_work' AS entity, film_work_id AS id, genre_id AS linked_id FROM genre_film_work
UNION ALL BY NAME
SELECT 'person_film_work' AS entity, film_work_id AS id, person_id AS linked_id, role FROM person_film_work
