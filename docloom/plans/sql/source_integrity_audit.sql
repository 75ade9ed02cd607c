WITH links AS (
    SELECT 'genre_film_work' AS link_table, film_work_id, genre_id AS linked_id, NULL::VARCHAR AS role,
           count(*) AS n_rows, count(genre.id) > 0 AS has_target, true AS is_listed
    FROM genre_film_work
    LEFT JOIN genre ON id = genre_id
    GROUP BY film_work_id, genre_id
    UNION ALL
    SELECT 'person_film_work', film_work_id, person_id, role,
           count(*), count(person.id) > 0, coalesce(role IN ('actor', 'writer', 'director'), false)
    FROM person_film_work
    LEFT JOIN person ON id = person_id
    GROUP BY film_work_id, person_id, role
), problems AS (
    SELECT link_table, film_work_id, linked_id, role,
           unnest([
               CASE WHEN film_work.id IS NULL THEN 'unknown_film' END,
               CASE WHEN NOT has_target THEN 'unknown_target' END,
               CASE WHEN n_rows > 1 THEN 'repeated' END,
               CASE WHEN NOT is_listed THEN 'unlisted_role' END
           ]) AS problem,
           n_rows
    FROM links
    LEFT JOIN film_work ON id = film_work_id
)
SELECT * FROM problems WHERE problem IS NOT NULL
