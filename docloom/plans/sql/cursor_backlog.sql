WITH backlog AS (
    SELECT job_name, usable, cursor_at, count(id) AS n_due, coalesce(max(last_update_at), cursor_at) AS next_at
    FROM (${saved_cursors})
    LEFT JOIN (${film_documents}) ON last_update_at > cursor_at
    GROUP BY job_name, usable, cursor_at
)
SELECT job_name, usable,
       replace(strftime(make_timestamp(epoch_us(cursor_at)), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')
           AS cursor_text,
       n_due,
       replace(strftime(make_timestamp(epoch_us(next_at)), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')
           AS next_cursor_text
FROM backlog
