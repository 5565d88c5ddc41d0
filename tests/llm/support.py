"""Test data and helpers for the corpus operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n",
    "one",
    "one",
    "É ß 中文 😀",
    "\x00",
    "a" * 5000,
    "ab " * 3000,
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vé",
    "no",
    "pli",
    "dor",
    "an",
    "ush",
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[key])


def generate_prose(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def generate_mixed_texts(fragments: list[str], n_texts: int) -> list[str]:
    """Generate short texts by concatenating randomly chosen fragments."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(n_texts)
    ]


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
