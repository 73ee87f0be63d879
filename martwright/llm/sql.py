"""DuckDB versions of the corpus queries expressible in plain SQL. They assume ``doc_id`` is unique and non-null."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _words(table: str, key_col: str, text_expr: str, pattern: str) -> str:
    return f"""(
    SELECT {key_col}, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT {key_col}, regexp_extract_all({text_expr}, {pattern}) AS words FROM {table})
)"""


def _word_window_sql(key_col: str, width: int) -> str:
    return f"list(word) OVER (PARTITION BY {key_col} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)"


CONTAMINATION = f"""
WITH item_words AS {_words("benchmark", "item_id", _LOWERCASE_TEXT, _ALPHANUMERIC_WORD_PATTERN)},
words AS {_words("documents", "doc_id", _LOWERCASE_TEXT, _ALPHANUMERIC_WORD_PATTERN)},
phrases AS (
    SELECT item_id, {_word_window_sql("item_id", 10)} AS phrase FROM item_words QUALIFY len(phrase) = least(n_words, 10)
),
ahead AS (SELECT doc_id, place, {_word_window_sql("doc_id", 10)} AS run FROM words),
widths AS (SELECT DISTINCT len(phrase) AS width FROM phrases),
beginnings AS (SELECT doc_id, place, run[:width] AS phrase FROM ahead, widths),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + len(phrase))) AS hit
    FROM beginnings JOIN phrases USING (phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY 1
)
SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD_PATTERN})) AS n_words, coalesce(hits, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM documents LEFT JOIN found USING (doc_id)
"""

REPEATED_WORDS = f"""
WITH words AS {_words("documents", "doc_id", _TEXT, _WORD_PATTERN)},
ahead AS (SELECT *, array_to_string({_word_window_sql("doc_id", 13)}, ' ') AS run FROM words),
judged AS (SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM ahead),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY 1
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS {_words("documents", "doc_id", _LOWERCASE_TEXT, _WORD_PATTERN)},
shingles AS (
    SELECT DISTINCT doc_id, array_to_string({_word_window_sql("doc_id", 3)}, ' ') AS shingle
    FROM words QUALIFY place <= greatest(n_words - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
       min(reached) AS component_id, doc_id = component_id AS kept
FROM reachable GROUP BY 1
"""
