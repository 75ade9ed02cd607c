SELECT batch_id, min(loaded_at) AS loaded_at, count(*) AS n_entries,
       count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (len(changed_fields) > 0) AS n_changed,
       count(*) FILTER (NOT is_new AND len(changed_fields) = 0) AS n_redundant,
       count(*) FILTER (is_current) AS n_current
FROM (${entry_changes})
GROUP BY batch_id
