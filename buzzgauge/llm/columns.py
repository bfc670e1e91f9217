"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from buzzgauge.llm.words import apply_in_batches


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def text_hash(text: Column | str = "text") -> Column:
    """Return a 128-bit content hash, used to match duplicates without shuffling the text."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32)).alias(
        "key"
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` as an Arrow UDF, passing it size-limited batches of sanitized, non-null texts."""

    @F.arrow_udf(return_type)
    def transform_texts(texts: pa.Array) -> pa.Array:
        return apply_in_batches(func, texts)

    return transform_texts(sanitize_text(text))


def bucketize(value: Column, bounds: Sequence[int | str]) -> Column:
    """Count the ascending `bounds` less than or equal to `value` using binary search. Return 0 for null."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.lit(list(bounds))
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, count + step) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
