WITH gaps AS (
    SELECT *, epoch_us(committed_at) - epoch_us(lag(committed_at) OVER in_order) AS gap
    FROM (SELECT DISTINCT * FROM catalog_edits)
    WINDOW in_order AS (PARTITION BY entity, id ORDER BY committed_at)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3000000) OVER (PARTITION BY entity, id ORDER BY committed_at) AS burst FROM gaps
)
SELECT entity, id, min(committed_at) AS started_at, max(committed_at) AS ended_at, count(*) AS n_edits,
       max(edit_id) AS last_edit_id
FROM numbered
GROUP BY entity, id, burst
