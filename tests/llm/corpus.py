"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from martwright.sources.schemas import BIGINT, TEXT, from_records, schema_of

DOCUMENTS_SCHEMA = schema_of(doc_id=BIGINT, text=TEXT)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two",
    "é",
    "naïve\u00a0café 漢字 🙂",
    "a\x00b c",
]
EDGE_CASE_TEXTS += ["x " * 150, "y" * 400, "...!"]


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_words(
    rng, num_words, syllables=("ka", "lo", "mi", "né", "Ru", "sho", "ta", "vé")
):
    """Return random words of one to three syllables."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def replace_random_words(rng, words, num_edits):
    """Return a copy of ``words`` with up to ``num_edits`` random positions replaced."""
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return words


def generate_rows_with_duplicates(seed, count=70):
    """Return ``(doc_id, text)`` rows with exact and near duplicates, shared passages, and edge-case texts and IDs."""
    rng = random.Random(seed)
    texts = [generate_words(rng, 80)]
    for _ in range(count):
        original = rng.choice(texts)
        new_words = generate_words(rng, rng.randint(1, 60))
        start = rng.randrange(len(original))
        excerpt = original[start : start + rng.randint(8, 40)]
        variants = [
            new_words,
            original,
            replace_random_words(rng, original, 2),
            new_words + excerpt + new_words,
            new_words[:3] * 15,
        ]
        texts.append(rng.choice(variants))
    texts = [
        "".join(word + rng.choice([" "] * 40 + ["\n", " \t"]) for word in words)
        for words in texts
    ]
    texts += EDGE_CASE_TEXTS * 2 + texts[:3]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    return (
        rows
        + rows[:5]
        + [
            (rows[0][0], texts[0] + "more"),
            (None, texts[1]),
            (None, texts[2] * 2),
            (None, None),
        ]
    )


def make_partitioned_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame with three partitions."""
    return from_records(spark, rows, schema).repartition(3)
