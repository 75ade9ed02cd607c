"""Reference DuckDB SQL for the queries, where SQL can express them, over views named after the input tables.

These definitions serve as documentation and test oracles. They are written for clarity, not for scale.
"""

EXACT_DUPLICATES_SQL = r"""
SELECT
    doc_id,
    first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY compared) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    sha256(compared) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compared FROM documents)
WINDOW best_first AS (PARTITION BY compared ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""

DOCUMENT_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

SIMILAR_TEXTS_SQL = f"""
WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest(
            list_transform(range(greatest(len(words) - 2, 1)), lambda i: array_to_string(words[i + 1 : i + 3], ' '))
        ) AS shingle
        FROM ({DOCUMENT_WORDS_SQL})
        WHERE len(words) > 0
    )
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
),
reached AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# All language-model score columns except those specific to the recurrent model.
UNIGRAM_SCORES_SQL = f"""
WITH
folds AS (
    -- DuckDB has no CRC-32, so it is spelled out bit by bit.
    SELECT doc_id, words, xor(4294967295, list_reduce(
        flatten(list_transform(
            string_split(doc_id::VARCHAR, ''), lambda c: list_transform(range(8), lambda i: (ascii(c) >> i) & 1)
        )),
        lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1)),
        4294967295
    )) % 7 = 2 AS held_out
    FROM ({DOCUMENT_WORDS_SQL})
),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, '')) AS token FROM folds),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
