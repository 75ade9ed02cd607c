WITH cursors AS (
    SELECT max(last_update_at) FILTER (last_update_at <= TIMESTAMPTZ '2023-12-01 00:00:00+00') AS after_first,
           max(last_update_at) AS after_second
    FROM (${dated_documents})
)
SELECT *, CASE WHEN last_update_at <= TIMESTAMPTZ '2023-12-01 00:00:00+00' THEN 1 ELSE 2 END AS batch_no,
       (SELECT after_first FROM cursors) AS cursor_at_restart,
       (SELECT after_second FROM cursors) AS saved_cursor
FROM (${loadable_documents})
