-- What `queries.near_duplicates` must return, by brute force in DuckDB's SQL.
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
        lead(word, 3) OVER onward, lead(word, 4) OVER onward
    ) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT pair.doc_id, other_id, 2 * shared = a.n_shingles + b.n_shingles AS is_same_set
    FROM (
        SELECT mine.doc_id, theirs.doc_id AS other_id, count(*) AS shared
        FROM shingles mine JOIN shingles theirs USING (shingle)
        GROUP BY ALL
    ) pair
    JOIN sizes a ON a.doc_id = pair.doc_id
    JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    coalesce(
        (SELECT min(other_id) FROM links WHERE links.doc_id = sizes.doc_id AND is_same_set), doc_id
    ) AS representative_id
FROM sizes
