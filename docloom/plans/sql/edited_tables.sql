-- Common table expressions that put the edited tables in the place of the given ones. They need "merged".
film_work AS (SELECT id, name AS title, description, rating, updated_at FROM merged WHERE entity = 'film_work'),
genre AS (SELECT id, name, updated_at FROM merged WHERE entity = 'genre'),
person AS (SELECT id, name AS full_name, updated_at FROM merged WHERE entity = 'person'),
genre_film_work AS (SELECT id AS film_work_id, linked_id AS genre_id FROM merged WHERE entity = 'genre_film_work'),
person_film_work AS (
    SELECT id AS film_work_id, linked_id AS person_id, role FROM merged WHERE entity = 'person_film_work'
)
