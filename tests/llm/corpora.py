"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanetide.runtime import small_table
from tests.comparing import collect_records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00",
    "naïve 😀 日本語 ΟΔΟΣ İ",
    "e\u0301\xa0\ufeff\x1c",
]
EDGE_CASE_TEXTS += ["a" * 700, "ab " * 300]
# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "size",
    "digest",
    "doc_key",
    "runs",
    "spans",
    "group",
    "document",
    "_carried0",
    "_salt",
    "a.b",
)


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return small_table(spark, enumerate(texts), "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(
    rows: Iterable[dict], replaced: Iterable[str] = ()
) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(replaced)
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows sorted by `doc_id`, nulls last."""
    return sorted(
        collect_records(df), key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )


def find_true_spans(flags: Iterable[bool]) -> list[dict]:
    """Return the half-open span of each maximal run of true flags."""
    mask = "".join("x" if flag else " " for flag in flags)
    return [{"start": run.start(), "end": run.end()} for run in re.finditer("x+", mask)]
