"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _explode_words_sql(words: str, table: str, key: str, width: int) -> str:
    """Build SQL returning each `word`, its position (`place`) and the n-gram of up to `width` words from it (`ahead`)."""
    return f"""
SELECT *,
    list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS ahead
FROM (
    SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, {words} AS words FROM {table}))"""


REPEATED_PASSAGES = f"""
WITH windows AS (
    SELECT doc_id, place, word, len(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
    FROM ({_explode_words_sql(_WORDS, "documents", "doc_id", 50)})),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM windows)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

BENCHMARK_CONTAMINATION = f"""
WITH windows AS (
    SELECT item_id, ahead AS words
    FROM ({_explode_words_sql(_NORMALISED_WORDS, "(SELECT DISTINCT * FROM benchmark)", "item_id, text", 10)})
    WHERE len(ahead) = 10 OR place = 1),
runs AS (
    SELECT doc_id, place, ahead[:width] AS words
    FROM ({_explode_words_sql(_NORMALISED_WORDS, "documents", "doc_id", 10)})
    JOIN (SELECT DISTINCT len(words) AS width FROM windows) ON width <= len(ahead)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(words))) AS hit FROM runs JOIN windows USING (words))
    GROUP BY doc_id)
SELECT doc_id, len({_NORMALISED_WORDS}) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)"""
