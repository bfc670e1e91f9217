"""Builders for small test corpora. All generated texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row rows block label score ids node size shard slot place identity trained deleted folder a.b".split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def make_edge_case_documents(long_doc_words: int = 60_000) -> list[Document]:
    """Build documents covering nulls, blank text, very long text, non-ASCII text, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, "a row without an id"),
        (9004, generate_text(9004, long_doc_words)),
        (9005, "Ünïcödé İ 漢字 🙂 no\x1cbreak\x0bhere\x00"),
        (9006, "the same row twice"),
        (9006, "the same row twice"),
        (9007, "one id"),
        (9007, "with two different texts"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    conflicting_columns = [
        F.lit("unrelated").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .select("*", *conflicting_columns)
    )


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, label int").coalesce(1)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))
