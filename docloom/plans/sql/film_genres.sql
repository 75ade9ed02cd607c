SELECT DISTINCT f.id, g.name AS genre
FROM film_work f
JOIN genre_film_work l ON l.film_work_id = f.id
JOIN genre g ON g.id = l.genre_id
WHERE g.name IS NOT NULL
