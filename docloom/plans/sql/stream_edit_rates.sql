WITH edits AS (SELECT DISTINCT *, epoch_us(committed_at) - epoch_us(updated_at) AS lag FROM catalog_edits)
SELECT to_timestamp(floor(epoch_us(committed_at) / 3600000000) * 3600) AS hour_start, entity,
       count(*) AS n_edits,
       count(*) FILTER (op = 'delete') AS n_deletes,
       count(*) FILTER (lag > 3000000) AS n_lagging,
       max(lag) AS max_lag_micros
FROM edits
GROUP BY ALL
