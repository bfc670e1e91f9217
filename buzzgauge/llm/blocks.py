"""Store a corpus as dictionary-encoded blocks of documents, each with its own vocabulary.

A per-word lookup join would shuffle one row per occurrence. Instead, each block looks up its distinct words once
and applies the results to its compressed word codes. This also eliminates skew: even the most frequent word in
the corpus has only one row per block.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

from buzzgauge.llm.arrays import to_list_array, lengths_to_offsets, pack, unpack
from buzzgauge.llm.columns import sanitize_text
from buzzgauge.llm.words import TokenizedTexts, iter_chunks, estimate_row_bytes
from buzzgauge.session import materialize

# Parquet readers load a whole row group into memory, and by default writers check its size only every 100 rows.
LARGE_ROWS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}
# Most word codes fit in one byte. This sentinel marks the rest, which are stored separately in `rare_codes`.
_RARE = 255

Tokenizer = Callable[[pa.Array], pa.ListArray]


def encode_blocks(docs: DataFrame, split: Tokenizer, block_bytes: int) -> DataFrame:
    """Tokenize `text` and materialize blocks of about `block_bytes` of text to shared storage.

    Each row contains the `block` ID, the documents' other columns in `rows`, their word counts in `lengths`, the
    `vocabulary`, and the packed codes of all words, which `word_codes` decodes.
    """
    rows = docs.select(
        F.struct(*docs.drop("text").columns).alias("row"), sanitize_text()
    )
    schema = (
        StructType()
        .add("rows", ArrayType(rows.schema["row"].dataType))
        .add("lengths", ArrayType(IntegerType()))
        .add("vocabulary", ArrayType(StringType()))
        .add("codes", BinaryType())
        .add("rare_codes", BinaryType())
    )
    blocks = rows.mapInArrow(partial(_encode_block_batches, split, block_bytes), schema)
    return materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), LARGE_ROWS
    )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over a task's record batches one row at a time."""
    return (block for batch in batches for block in batch.to_struct_array())


def word_codes(block: pa.StructScalar) -> np.ndarray:
    """Return the vocabulary index of each word in a block's texts."""
    codes = unpack(block["codes"].as_py(), np.uint32)
    codes[codes == _RARE] = unpack(block["rare_codes"].as_py(), np.uint32)
    return codes


def _encode_block_batches(
    split: Tokenizer, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, tokenized_chunks, buffered_bytes = [], [], 0
    for chunk in iter_chunks(batches):
        # Copy the rows, since a slice would keep its whole batch of texts in memory.
        rows.append(pa.concat_arrays([chunk["row"]]))
        tokenized_chunks.append(TokenizedTexts.from_lists(split(chunk["text"])))
        buffered_bytes += estimate_row_bytes(chunk["text"]).sum()
        if buffered_bytes >= block_bytes:
            yield _build_block(rows, tokenized_chunks)
            rows, tokenized_chunks, buffered_bytes = [], [], 0
    if rows:
        yield _build_block(rows, tokenized_chunks)


def _build_block(rows: list[pa.Array], chunks: list[TokenizedTexts]) -> pa.RecordBatch:
    """Merge chunks into a block. Sort the vocabulary by descending frequency, then by word, for best compression."""
    merged = pa.concat_arrays(
        [chunk.vocabulary for chunk in chunks]
    ).dictionary_encode()
    counts = np.bincount(
        merged.indices, np.concatenate([np.bincount(chunk.codes) for chunk in chunks])
    )
    frequencies = pa.table({"count": counts, "word": merged.dictionary})
    order = pc.sort_indices(
        frequencies, [("count", "descending"), ("word", "ascending")]
    )
    new_codes = np.argsort(order.to_numpy()).astype(np.uint32)[
        merged.indices.to_numpy()
    ]
    offsets = lengths_to_offsets(np.array([len(chunk.vocabulary) for chunk in chunks]))
    codes = np.concatenate(
        [
            new_codes[offset + chunk.codes]
            for offset, chunk in zip(offsets, chunks, strict=False)
        ]
    )
    list_values = {
        "rows": pa.concat_arrays(rows),
        "lengths": np.concatenate([chunk.lengths for chunk in chunks]),
        "vocabulary": merged.dictionary.take(order),
    }
    columns = {
        name: to_list_array(values, np.array([len(values)]))
        for name, values in list_values.items()
    }
    rare_codes = codes[codes >= _RARE]
    return pa.record_batch(
        {
            **columns,
            "codes": [pack(np.minimum(codes, _RARE))],
            "rare_codes": [pack(rare_codes)],
        }
    )
