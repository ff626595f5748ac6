"""DuckDB equivalents of the ``queries`` functions that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS passage, count(*) OVER ahead AS length FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
late AS (
    SELECT doc_id, place, doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_late FROM windows WHERE length = 50
),
judged AS (
    SELECT doc_id, place, word, bool_or(coalesce(is_late, false)) OVER behind AS removed
    FROM placed LEFT JOIN late USING (doc_id, place)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (WHERE removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = f"""
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS steps
    FROM embeddings WHERE {_FINITE}
),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, CAST(list_dot_product(asked.steps, found.steps) AS BIGINT) AS score
    FROM whole AS asked JOIN whole AS found ON asked.vec_id <> found.vec_id WHERE asked.vec_id % 20 = 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS place FROM scored)
SELECT query_id, CAST(place AS INTEGER) AS rank, vec_id, score FROM ranked WHERE place <= 20
"""
