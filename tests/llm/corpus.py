"""Synthetic corpus helpers and pure-Python reference implementations of tokenization and shingling."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.frames import create_literal_df

# Covers all ASCII whitespace, whitespace lookalikes, non-ASCII letters and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "É é",
    "a\u00a0b\x1cc \x00 \x00\x00",
    "😀 ok",
]
EDGE_CASE_TEXTS += ["x" * 9000, "x" * 9001]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of(text, lower=True)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random lowercase words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def add_typos(text: str, seed: int, num_typos: int) -> str:
    """Return `text` with `num_typos` randomly chosen words misspelled."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_typos):
        words[i] += f"~{seed}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from `rows` with three partitions."""
    return create_literal_df(spark, rows, schema).repartition(3)
