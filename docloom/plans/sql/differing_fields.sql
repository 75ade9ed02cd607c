-- The names of the fields in which the documents "a" and "b" differ, whatever the order of their lists.
list_filter([
    CASE WHEN list_sort(a.actors) IS DISTINCT FROM list_sort(b.actors) THEN 'actors' END,
    CASE WHEN list_sort(a.actors_names) IS DISTINCT FROM list_sort(b.actors_names) THEN 'actors_names' END,
    CASE WHEN a.description IS DISTINCT FROM b.description THEN 'description' END,
    CASE WHEN list_sort(a.director) IS DISTINCT FROM list_sort(b.director) THEN 'director' END,
    CASE WHEN list_sort(a.genre) IS DISTINCT FROM list_sort(b.genre) THEN 'genre' END,
    CASE WHEN a.imdb_rating IS DISTINCT FROM b.imdb_rating THEN 'imdb_rating' END,
    CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
    CASE WHEN list_sort(a.writers) IS DISTINCT FROM list_sort(b.writers) THEN 'writers' END,
    CASE WHEN list_sort(a.writers_names) IS DISTINCT FROM list_sort(b.writers_names) THEN 'writers_names' END
], lambda name: name IS NOT NULL)
