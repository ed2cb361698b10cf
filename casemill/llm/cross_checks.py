"""Brute-force DuckDB reference queries for validating the results of corpus jobs."""

HAMMING_NEIGHBOURS_SQL = """
WITH codes AS (
    SELECT DISTINCT
        vec_id,
        rpad(
            array_to_string([if(x > 0 AND NOT isnan(x), 1, 0) FOR x IN embedding], ''),
            CAST((len(embedding) + 7) // 8 * 8 AS INTEGER),
            '0'
        ) AS code
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
)
SELECT
    asked.vec_id AS query_id,
    CAST(row_number() OVER (
        PARTITION BY asked.vec_id, asked.code
        ORDER BY hamming(asked.code, other.code), other.vec_id
    ) AS INTEGER) AS rank,
    other.vec_id AS neighbour_id,
    CAST(hamming(asked.code, other.code) AS INTEGER) AS distance
FROM codes AS asked
JOIN codes AS other ON length(asked.code) = length(other.code)
WHERE asked.vec_id % 20 = 0
QUALIFY rank <= 10
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS node,
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
windows AS (
    SELECT
        node,
        place,
        concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle,
        lead(word, 2) OVER onward IS NOT NULL AS is_full
    FROM (SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY node ORDER BY place)
),
shingles AS MATERIALIZED (SELECT DISTINCT node, shingle FROM windows WHERE is_full OR place = 1),
sizes AS MATERIALIZED (SELECT node, count(*) AS n FROM shingles GROUP BY node),
links AS MATERIALIZED (
    SELECT src, dst
    FROM (
        SELECT one.node AS src, other.node AS dst, count(*) AS shared
        FROM shingles AS one
        JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS one ON one.node = src
    JOIN sizes AS other ON other.node = dst
    WHERE 100 * shared >= 90 * (one.n + other.n - shared)
),
reached AS (
    SELECT node, doc_id FROM texts
    UNION
    SELECT dst, doc_id FROM reached JOIN links ON src = node
)
SELECT texts.doc_id, coalesce(n, 0) AS n_shingles, component_id
FROM texts
JOIN (SELECT node, min(doc_id) AS component_id FROM reached GROUP BY node) USING (node)
LEFT JOIN sizes USING (node)
"""
