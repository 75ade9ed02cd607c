WITH lists AS (
    SELECT id, unnest(['actors', 'writers']) AS path, unnest([actors, writers]) AS people FROM (${current_entries})
), entries AS (
    SELECT id, path, (generate_subscripts(people, 1) - 1)::INTEGER AS elem, unnest(people) AS entry FROM lists
)
SELECT id, path, elem, entry.id AS person_id, entry.name AS name FROM entries WHERE entry IS NOT NULL
