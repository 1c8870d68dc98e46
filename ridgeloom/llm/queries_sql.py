"""Brute-force DuckDB reference implementations of the deduplication queries, for validation on small tables."""

EXACT_DUPLICATES = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM squeezed
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS length FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along,
        lead(word, 4) OVER along
    ) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(1, length - 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT pairs.doc_id, other
    FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
"""
