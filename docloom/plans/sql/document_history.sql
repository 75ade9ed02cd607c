WITH numbered AS (
    SELECT *, sum((is_new OR len(changed_fields) > 0)::INTEGER) OVER (PARTITION BY id ORDER BY entry_id) AS version
    FROM (${entry_changes})
), versions AS (
    SELECT id, version::INTEGER AS version_no, min(entry_id) AS first_entry_id, count(*) AS n_entries,
           first(loaded_at ORDER BY entry_id) AS valid_from, first(changed_fields ORDER BY entry_id) AS changed
    FROM numbered
    GROUP BY id, version
)
SELECT * EXCLUDE (changed), lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       changed AS changed_fields
FROM versions
