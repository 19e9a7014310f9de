"""Helpers for small test corpora. All words, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftick.llm.texts import TextBatch

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "one two",
    "İstanbul'da ΟΔΟΣ. Straße é　終わり。 🙂🙂 İ.   \u0085 end",
    "nul\x00inside \x1c\x1f <|endoftext|>after<|startoftext|> it's 1234, we'LL  see!!  ",
    "z" * 30_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def vocabulary(
    rng: random.Random, size: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(size)]


def random_text(rng: random.Random, words: list[str], num_words: int) -> str:
    return " ".join(rng.choices(words, k=num_words))


def make_texts(texts: Iterable[str | None]) -> TextBatch:
    """Build a TextBatch from a slice of a larger Arrow array, as a Spark task would receive it."""
    return TextBatch(
        pa.array(["before", *(text or "" for text in texts), "after"])[1:-1]
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_fields: tuple[str, pa.DataType]
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns followed by any `extra_fields`."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), *extra_fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one with a dotted name."""
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "odd.name"], F.lit("theirs"))
    )
