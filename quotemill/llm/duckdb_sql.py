"""Brute-force DuckDB SQL for near-duplicate grouping, used as a reference in tests."""

JACCARD_GROUPS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, shingle FROM (
            SELECT *, string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
                AS shingle
            FROM words)
        WHERE place <= greatest(n - 4, 1)),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    overlapping AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY one, other),
    links AS MATERIALIZED (
        SELECT one, other
        FROM overlapping JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
    reachable AS (
        SELECT doc_id, doc_id AS member FROM documents
        UNION SELECT doc_id, other FROM reachable JOIN links ON one = member)
    SELECT doc_id, n_shingles, min(member) AS component_id
    FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""
