"""Reference implementations of corpus reports in DuckDB SQL, with no pruning or optimizations."""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM worded
    ),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w
        ) AS shingle
        FROM placed
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n - 3, 1)
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    intersections AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT one, other
        FROM intersections JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
    )
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
