"""Helpers for generating synthetic test documents."""

import random
from collections.abc import Iterable, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

# Synthetic texts with unusual whitespace, Unicode scripts and control characters.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        " \t\r\n\x0b\x0c",
        "a",
        "  two  spaces  ",
        "line\r\nends\n\n",
    ),
    *("▁marks▁▁ in▁ text", "nul\0 and del\x7f", "\x7f", "no\xa0break 　\x85\x1c"),
    *("<s> </s> <unk> <0x41>", "a<|endoftext|>b <|startoftext|>", "it's 'll I'M 12345"),
    *(
        "é ́e Å",
        "İSTANBUL ΟΔΟΣ ẞ ǅ",
        "日本語のテキスト、中文。",
        "😀 𝔘 \U0010ffff � ￿",
    ),
    *("a" * 5000, " " * 100, "ab" * 2000, "=" * 333),
]


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    syllables = [onset + vowel for onset in "bcdfghlmnprstvw" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)]


def generate_text(seed: int, length: int) -> str:
    """Generate a line of ``length`` space-separated random words."""
    return " ".join(generate_words(seed, length))


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random insertions, deletions or replacements."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_words = [f"x{rng.randrange(10**9)}"]
        words[index : index + 1] = rng.choice(
            [new_words, [], [*new_words, words[index]]]
        )
    return words


def documents(
    spark: SparkSession,
    texts: Iterable[str | None] | Mapping,
    id_column: str = "doc_id",
) -> DataFrame:
    """Create a three-partition DataFrame of texts, using mapping keys or 0-based indexes as ids."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_documents_df(spark, list(rows), id_column)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs. Ids may be null or duplicated."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts})).repartition(
        3
    )


def collect_sorted_by_doc_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by ascending ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
