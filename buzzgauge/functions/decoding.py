"""Decode message payloads that contain a JSON object or a Python dict literal.

A single Arrow UDF normalizes every message for Spark's JSON reader, which then builds the records.
Nearly all messages take the vectorized fast path (see `regular_form`), in 1 MiB chunks. The rest
(malformed, mistyped or unusually escaped) fall back to row-by-row parsing. Both paths produce the same values.
"""

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buzzgauge.functions import literals, regular_form
from buzzgauge.session import session_settings

# Pickle the helper modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(literals)
cloudpickle.register_pickle_by_value(regular_form)

_NORMALIZED_TYPE = pa.struct(
    {
        "readable": pa.string(),
        "reason": pa.string(),
        "json": pa.string(),
        "fields": pa.int32(),
    }
)
# Limit the chunk size: normalization holds several copies of its input, and workers retain their peak memory.
_SLICE_BYTES = 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to the chunk size for actions and streams started inside a `with` block.

    Otherwise a worker receives 10,000 messages at once before chunking them, and a long task leaves it
    holding memory for several such batches. A batch size already set on the session takes precedence.
    """
    return session_settings(
        spark,
        {BATCH_BYTES_SETTING: spark.conf.get(BATCH_BYTES_SETTING, str(_SLICE_BYTES))},
    )


def with_decoded_record(
    messages_df: DataFrame,
    schema: StructType,
    python_literals: bool = True,
    keep_json: bool = False,
) -> DataFrame:
    """Decode the binary `value` column of a batch or streaming DataFrame without dropping rows.

    Adds `record`, a struct matching `schema` in which missing and mistyped fields are null, and
    `reason`, which is null if the value decodes to an object and otherwise gives the rejection reason:
    `empty`, `not_utf8`, `unparsable` or `not_object`. If `python_literals` is false, only JSON is accepted.
    `keep_json` also adds `json`, the object as strict JSON including unknown fields, and its `field_count`.

    Spark doesn't prune nested fields from its JSON reader, so jobs should omit unused fields
    from `schema`. The full message is validated either way.
    """
    patterns = regular_form.build_fast_path_patterns(schema, python_literals)

    def parse_fallback(payload: bytes | None) -> dict:
        parsed, reason = literals.parse_object(payload, python_literals)
        if reason:
            return {"reason": reason}
        try:
            full_json = literals.to_strict_json(parsed) if keep_json else None
        except RecursionError:
            # Python's parser has a much lower nesting limit, so a payload this deep must already be JSON.
            full_json = payload.decode()
        return {
            "readable": json.dumps(literals.conform_to_schema(parsed, schema)),
            "json": full_json,
            "fields": len(parsed),
        }

    def normalize_chunk(payloads: pa.Array, is_utf8: pa.Array) -> pa.Array:
        texts = regular_form.regular_texts(
            pc.if_else(is_utf8, payloads, None), patterns
        )
        null_strings = pa.nulls(len(texts), pa.string())
        null_ints = pa.nulls(len(texts), pa.int32())
        fast_path_columns = [
            texts,
            null_strings,
            regular_form.normalize_quotes(texts) if keep_json else null_strings,
            null_ints,
        ]
        needs_fallback = texts.is_null()
        with literals.integers_of_any_length():
            fallback_rows = pa.array(
                [
                    parse_fallback(payload)
                    for payload in payloads.filter(needs_fallback).to_pylist()
                ],
                _NORMALIZED_TYPE,
            )
        columns = [
            pc.replace_with_mask(column, needs_fallback, fallback)
            for column, fallback in zip(fast_path_columns, fallback_rows.flatten())
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_NORMALIZED_TYPE))

    @F.arrow_udf("readable string, reason string, json string, fields int")
    def normalize_payloads(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for payloads, is_utf8 in batches:
            for chunk in regular_form.slices(payloads, _SLICE_BYTES):
                # Copy each slice, because Arrow's `if_else` misreads string arrays with a non-zero offset.
                yield normalize_chunk(
                    pa.concat_arrays([payloads[chunk]]),
                    pa.concat_arrays([is_utf8[chunk]]),
                )
        pa.default_memory_pool().release_unused()

    # Prevent predicate pushdown from evaluating the UDF or `from_json` twice. Filters are not pushed
    # below a non-deterministic function or a generator.
    normalized = normalize_payloads.asNondeterministic()(
        "value", F.is_valid_utf8(F.col("value").cast("string"))
    )
    record = F.explode(F.array(F.from_json("respelled.readable", schema))).alias(
        "record"
    )
    new_columns = [record, "respelled.reason"]
    if keep_json:
        field_names = F.array_distinct(F.json_object_keys("respelled.json"))
        new_columns += [
            "respelled.json",
            F.coalesce("respelled.fields", F.array_size(field_names)).alias(
                "field_count"
            ),
        ]
    return messages_df.withColumn("respelled", normalized).select(
        *messages_df.columns, *new_columns
    )
