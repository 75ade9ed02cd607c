WITH marked AS (
    SELECT *, max(updated_at) OVER (ORDER BY edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM (SELECT DISTINCT * FROM catalog_edits)
)
SELECT edit_id, entity, id,
       CASE WHEN entity IN ('genre_film_work', 'person_film_work') THEN 'link'
            WHEN op = 'delete' THEN 'delete'
            WHEN updated_at IS NULL THEN 'undated'
            WHEN updated_at <= high_water THEN 'late'
       END AS reason,
       high_water,
       CASE WHEN reason = 'late' THEN epoch_us(high_water) - epoch_us(updated_at) END AS behind_micros
FROM marked
WHERE reason IS NOT NULL
