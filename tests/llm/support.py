"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 34 !?",
    "  Padded\ttext,\r\nover  lines \n\n",
    "no break em\x1cfile\x85next\x00null",
    "İstanbul STRASSE ß ǅ 日本語のテキスト 🙂🙂 नमस्ते",
    "twice the same",
    "twice the same",
    "y" * 30_000,
    "a very long text, " * 20_000,
]

# Names that the operators use for their internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "start",
    "words",
    "shard",
    "mask",
    "place",
    "terms",
    "_0",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows: Iterable[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add columns with conflicting names."""
    return add_conflicting_columns(
        table(spark, "doc_id long, text string", rows).coalesce(2), *extra_columns
    )


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
