"""Brute-force DuckDB reference SQL for the corpus queries, run against views named after the tables."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
# Use lead() because slicing the full word list once per word would take minutes on a long text.
_TEN_WORDS = ", ".join(f"lead(word, {offset}) OVER in_text" for offset in range(10))

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM items WHERE width > 0
), doc_words AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(1, len(words) + 1)) AS first, unnest(words) AS word FROM docs
), doc_runs AS (
    SELECT doc_id, first, n_words - first + 1 AS words_left, [{_TEN_WORDS}] AS run
    FROM doc_words WINDOW in_text AS (PARTITION BY doc_id ORDER BY first)
), doc_windows AS (
    SELECT doc_id, width, first, array_to_string(run[1:width], ' ') AS phrase
    FROM doc_runs JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON words_left >= width
), hit_words AS (
    SELECT doc_id, item, unnest(range(first, first + width)) AS place FROM doc_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
