"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import table

DOCUMENT_COLUMNS = "doc_id bigint, text string, source string"

# Names that the operators use for output or temporary columns.
CLASHING_NAMES = """doc _doc _doc_ _salt _tasks _fields _spans _copies _vector _votes _raw _score _toxicity features
    probability prediction label toxic fold size copies target group start row training trusted n_words kept score
    notices token_ids n_tokens part bytes id vector shard""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcödé ΣΑΣ İ 漢字 😀 é no\xa0break \x00 \x1c",
    "x" * 70_000,
    "again " * 300,
]


def random_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_near_duplicate(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(4)}"
        ] * rng.randint(0, 1)
    return words


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, null ids and sources, a duplicate row and an id with two texts."""
    rows = [(9000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (9100, " ".join(random_words(70, 9100)), None)
    null_id_rows = [
        (None, " ".join(random_words(60, 9101)), "odd"),
        (None, duplicate[1], None),
        (None, None, None),
    ]
    boundary_rows = [
        (2**63 - 1, " ".join(random_words(30_000, 9102)), "odd"),
        (-(2**63), "again " * 60, ""),
    ]
    return [
        *rows,
        duplicate,
        duplicate,
        (9100, "another text under that id", None),
        *null_id_rows,
        *boundary_rows,
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(table(spark, DOCUMENT_COLUMNS, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {"a.b": F.create_map(F.lit(1), F.lit(2))}
    return df.withColumns(
        {name: F.lit("clash") for name in CLASHING_NAMES} | extra_columns
    )


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
