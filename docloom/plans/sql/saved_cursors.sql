WITH saved AS (
    SELECT job_name, CASE WHEN json_valid(content) THEN content ->> 'last_record_date' END AS text FROM sync_state
), parsed AS (
    SELECT job_name,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?[+-]\d\d:\d\d')
                THEN TRY_CAST(text AS TIMESTAMPTZ)
                WHEN regexp_full_match(text, '\d\d\.\d\d\.\d{4}')
                THEN try_strptime(text || ' +00', '%d.%m.%Y %z')
           END AS saved_at
    FROM saved
)
SELECT job_name, saved_at IS NOT NULL AS usable, coalesce(saved_at, TIMESTAMPTZ '1700-01-01 00:00:00+00') AS cursor_at
FROM parsed
