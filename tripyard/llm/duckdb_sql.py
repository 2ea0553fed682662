"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

NEAREST_SIGN_CODES = """
WITH coded AS (
    SELECT vec_id,
           array_to_string(list_transform(embedding, lambda x: (x > 0)::INT), '')::BIT AS code
    FROM embeddings WHERE len(embedding) > 0
)
SELECT query.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY query.vec_id ORDER BY bit_count(xor(query.code, item.code)), item.vec_id
       )::INTEGER AS rank,
       item.vec_id AS neighbor_id,
       bit_count(xor(query.code, item.code)) AS distance
FROM coded query, coded item
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10
"""

WORDS_IN_REPEATED_WINDOWS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows
), judged AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
