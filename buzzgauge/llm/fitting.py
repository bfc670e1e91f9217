"""Model training helpers: bounded sampling of labelled texts and fixed-size aggregation over a corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.arrays import pack, unpack
from buzzgauge.llm.columns import doc_id, sanitize_text, text_hash
from buzzgauge.llm.words import iter_chunks

# Default limit on the number of labelled documents used to fit a classifier.
MAX_EXAMPLES = 20_000
# Number of slices an aggregated array is split into. Each slice is reduced by a single task.
_NUM_SLICES = 256


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct non-empty texts by id hash, returning `key`, `text` and `label`.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select(doc_id(), sanitize_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduped_by_id = (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .filter(F.col("text") != "")
    )
    return deduped_by_id.groupBy(text_hash()).agg(
        F.first("text").alias("text"), F.max("label").alias("label")
    )


def sum_over_corpus(
    docs: DataFrame, accumulate: Callable[[np.ndarray, pa.Array], None], size: int
) -> np.ndarray:
    """Aggregate all texts in `docs` into an array of `size` integers, updated in place by `accumulate(array, texts)`.

    Each task computes partial sums. These are merged per slice on the executors, and only the total is collected.
    """

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for chunk in iter_chunks(batches):
            accumulate(sums, chunk["text"])
        if sums.any():
            packed = [_pack_signed(part) for part in np.array_split(sums, _NUM_SLICES)]
            yield pa.record_batch({"slice": np.arange(_NUM_SLICES), "sums": packed})

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _unpack_signed(part.as_py()) for batch in batches for part in batch["sums"]
        )
        yield pa.record_batch(
            {"slice": [key[0].as_py()], "sums": [_pack_signed(total)]}
        )

    schema = "slice bigint, sums binary"
    slices = (
        docs.select(sanitize_text())
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("slice")
        .applyInArrow(merge_sums, schema)
        .collect()
    )
    parts = [_unpack_signed(sums) for _, sums in sorted(slices)]
    return np.concatenate(parts) if parts else np.zeros(size, np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _pack_signed(values: np.ndarray) -> bytes:
    return pack((values << 1) ^ (values >> 63))


def _unpack_signed(packed: bytes) -> np.ndarray:
    zigzag = unpack(packed)
    return (zigzag >> 1) ^ -(zigzag & 1)
