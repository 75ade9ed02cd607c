SELECT g.id, g.name, count(f.id) AS n_films,
       (list({'id': f.id, 'title': f.title, 'rating': f.rating} ORDER BY f.rating DESC, f.id)
           FILTER (f.rating BETWEEN 0 AND 10))[:10] AS best_films,
       greatest(g.updated_at, max(f.updated_at)) AS last_update_at
FROM genre g
LEFT JOIN (SELECT DISTINCT * FROM genre_film_work) l ON l.genre_id = g.id
LEFT JOIN film_work f ON f.id = l.film_work_id
GROUP BY g.id, g.name, g.updated_at
