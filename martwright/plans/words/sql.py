"""DuckDB SQL equivalents of the text statistics queries."""

from collections.abc import Iterable

from martwright.plans.sql_terms import strip_whitespace
from martwright.plans.words.counting import ENGLISH_STOP_WORDS


def build_word_count_sql(stop_words: Iterable[str]) -> str:
    """Build a query that counts the words in all documents, excluding ``stop_words``."""
    excluded = ", ".join(
        "'" + word.replace("'", "''") + "'" for word in ("", *stop_words)
    )
    return rf"""
    WITH tokens AS (SELECT unnest(regexp_split_to_array(text, '[ \r\n]')) AS token FROM documents),
    words AS (SELECT lower({strip_whitespace("token")}) AS word FROM tokens)
    SELECT word, count(*) AS occurrences FROM words WHERE word NOT IN ({excluded}) GROUP BY 1 ORDER BY 2 DESC, 1
    """


DOCUMENT_WORD_COUNTS = build_word_count_sql(ENGLISH_STOP_WORDS)

DOCUMENT_LINES = """
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS pieces FROM documents),
numbered AS (SELECT doc_id, generate_subscripts(pieces, 1) AS number, unnest(pieces) AS line FROM split)
SELECT doc_id, CAST(number AS INTEGER) AS line_no, line,
       CAST(len(regexp_extract_all(line, '[^ ]+')) AS INTEGER) AS tokens
FROM numbered WHERE line <> ''
"""
