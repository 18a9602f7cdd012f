"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "row",
    "name",
    "block",
    "position",
    "shard",
    "label",
    "score",
    "kept",
    "counts",
    "n_words",
    "n_tokens",
    "length",
    "offset",
    "epoch",
    "weight",
    "host",
    "rule",
    "node",
    "payload",
    "stratum",
    "start",
    "_salt",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "cho",
        "dé",
        "el",
        "fu",
        "gar",
        "ho",
        "in",
        "jo",
        "ka",
        "lu",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate IDs and duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ONE"),
        (6, " one\n"),
        (7, "two joined É 😀 wide\x00nul"),
        (8, generate_text(1, 30_000)),
        (9, "x" * 20_000),
        (10, generate_text(2, 80)),
        (10, generate_text(2, 80)),
        (10, generate_text(3, 80)),
        (-11, generate_text(3, 80).replace(" ", " \n")),
        (None, generate_text(2, 80)),
        (None, generate_text(4, 80)),
        (None, None),
        (2**62, "la " * 200),
    ]


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    conflicting_cols = [
        F.lit("clutter").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        spark.createDataFrame(rows, schema).coalesce(3).select("*", *conflicting_cols)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
