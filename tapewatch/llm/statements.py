"""What the two exact similarity queries compute, stated plainly in DuckDB's SQL over views named after the tables.

The statements list every pair and make no attempt to scale. The tests compare the queries with them.
"""

# Every id that each id reaches over `links`, itself included.
_REACHABILITY_SQL = """
reach AS (
    SELECT id, id AS reached FROM items
    UNION
    SELECT id, other FROM reach JOIN links ON one = reached
)"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE items AS (
    SELECT doc_id AS id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
numbered AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM items),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM numbered
    WINDOW text AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),{_REACHABILITY_SQL}
SELECT id AS doc_id, (SELECT count(*) FROM shingles WHERE shingles.id = reach.id) AS n_shingles,
    min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = id) AS n_links
FROM reach
GROUP BY id
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector, label FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x <> 0 FOR x IN vector])
),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),{_REACHABILITY_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links,
    min(reached) AS component_id, id = component_id AS kept
FROM reach
GROUP BY id
"""
