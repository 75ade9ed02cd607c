WITH copies AS (
    SELECT 'film_work' AS table_name, count(*) AS n, max(updated_at) AS updated_at FROM film_work t GROUP BY t
    UNION ALL SELECT 'genre', count(*), max(updated_at) FROM genre t GROUP BY t
    UNION ALL SELECT 'person', count(*), max(updated_at) FROM person t GROUP BY t
    UNION ALL SELECT 'genre_film_work', count(*), NULL FROM genre_film_work t GROUP BY t
    UNION ALL SELECT 'person_film_work', count(*), NULL FROM person_film_work t GROUP BY t
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_distinct_rows,
       min(updated_at) AS oldest_update, max(updated_at) AS newest_update, EXISTS (FROM film_work) AS source_ready
FROM unnest(['film_work', 'genre', 'person', 'genre_film_work', 'person_film_work']) AS tables(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
