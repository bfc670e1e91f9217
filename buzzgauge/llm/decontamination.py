"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Documents and items are split into sliding word windows, both literal and templated, and joined on the window hash.
Matching windows with the same offset between the two texts form an *alignment*. Its templated windows count only if
the slot bindings are consistent: wherever the item repeats a value, the document must repeat its own. For example,
"Ann gives Ann's ..." can be a reparameterised "Tom gives Tom's ...", but "Ann gives Bob's ..." cannot.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.columns import doc_id, sanitize_text, text_hash
from buzzgauge.llm.templates import Templates
from buzzgauge.llm.words import iter_chunks
from buzzgauge.operators.lookups import lookup_join
from buzzgauge.session import materialize

# An 8 MB Bloom filter drops nearly all corpus windows before the join. Saturation only adds false positives.
_BLOOM_WORDS = 2**20
_BLOOM_SHIFTS = (20, 26, 32)
_WINDOW_SCHEMA = "start bigint, window bigint, slots array<bigint>, key binary"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Matching windows must cover at least `enough_words` of the item's words, or a fraction `enough_share` of them.
    Items shorter than `window` words form a single window. Items shorter than `shortest_item` words are
    indistinguishable from ordinary text and never match.
    """

    window: int = 8
    shortest_item: int = 5
    enough_words: int = 13
    enough_share: float = 0.8


DEFAULT_RULE = LeakRule()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Search the full text of each document for every item in `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `contaminated` and `n_items` per document. The remaining columns describe the item with the most
    matched words (ties go to the lowest id): `item_id`, `matched_words`, `coverage` of the item, `reparameterised`,
    and the matched document span `first_word` to `end_word` (0-based, end exclusive). They are null for clean
    documents, including those without text. Items are deduplicated by text.
    """
    detail_cols = [
        "item_id",
        "matched_words",
        "coverage",
        "reparameterised",
        "first_word",
        "end_word",
    ]
    best_match = F.min_by(
        F.struct(*detail_cols), F.struct(-F.col("matched_words"), "item_id", "item")
    )
    leaks_by_text = (
        _find_leaked_items(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    joined = lookup_join(
        docs.select(doc_id(), text_hash()), materialize(leaks_by_text), ["key"], "left"
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows of `docs` that leak a benchmark item, leaving the others unchanged."""
    contaminated_keys = materialize(
        _find_leaked_items(docs, benchmark, rule).select("key").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), text_hash())
    return lookup_join(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def _find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return one row per distinct document text (identified by `key`) and leaked item."""
    items = benchmark.groupBy(sanitize_text(), text_hash()).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    schema = f"{_WINDOW_SCHEMA}, item_id bigint, item_words int, width int"
    item_windows = materialize(items.mapInArrow(partial(_item_windows, rule), schema))
    widths = [width for (width,) in item_windows.select("width").distinct().collect()]
    find_candidates = partial(
        _document_windows, widths, _build_bloom_filter(item_windows)
    )
    candidate_windows = docs.select(text_hash(), sanitize_text()).mapInArrow(
        find_candidates, _WINDOW_SCHEMA
    )
    item_lookup = item_windows.withColumnsRenamed(
        {"key": "item", "start": "item_start", "slots": "item_slots"}
    )
    matches = lookup_join(materialize(candidate_windows), item_lookup, ["window"])

    # Collect sets rather than lists so their size is bounded by the item length, regardless of duplicates.
    group_cols = ["key", "item", "item_id", "item_words", "width"]
    alignments = matches.groupBy(
        *group_cols, (F.col("start") - F.col("item_start")).alias("shift")
    ).agg(
        F.collect_set("item_start").alias("starts"),
        F.collect_set(F.when(F.size("slots") == 0, F.col("item_start"))).alias(
            "literal_starts"
        ),
        F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))).alias("bindings"),
    )
    valid_starts = F.when(
        _bindings_are_consistent(F.col("bindings")), F.col("starts")
    ).otherwise(F.col("literal_starts"))
    validated = alignments.withColumns(
        {"literal": _covered_positions("literal_starts"), "valid": valid_starts}
    )
    covered_words = validated.withColumn("word", F.explode(_covered_positions("valid")))
    overlaps = covered_words.groupBy(*group_cols).agg(
        F.size(F.collect_set("word")).cast("bigint").alias("matched_words"),
        F.size(
            F.collect_set(
                F.when(F.array_contains("literal", F.col("word")), F.col("word"))
            )
        ).alias("literal_words"),
        F.min(F.col("word") + F.col("shift")).alias("first_word"),
        F.max(F.col("word") + F.col("shift") + 1).alias("end_word"),
    )
    n_matched = F.col("matched_words")
    metrics = {
        "coverage": n_matched / F.col("item_words"),
        "reparameterised": n_matched > F.col("literal_words"),
    }
    meets_threshold = (n_matched >= rule.enough_words) | (
        F.col("coverage") >= rule.enough_share
    )
    return overlaps.withColumns(metrics).filter(meets_threshold)


def _bindings_are_consistent(bindings: Column) -> Column:
    """Check that each slot value in the item maps to exactly one value in the document."""
    pair_hashes = F.transform(bindings, lambda pair: F.xxhash64(pair))
    return F.size(F.array_distinct(pair_hashes)) == F.size(
        F.array_distinct(bindings.item_slots)
    )


def _covered_positions(starts_col: str) -> Column:
    """Return the distinct word positions covered by the windows whose start offsets are in `starts_col`."""
    return F.array_distinct(
        F.flatten(
            F.transform(
                starts_col, lambda start: F.sequence(start, start + F.col("width") - 1)
            )
        )
    )


def _item_windows(
    rule: LeakRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        templates = Templates(chunk["text"])
        widths = np.minimum(templates.lengths, rule.window)
        for width in np.unique(widths[templates.lengths >= rule.shortest_item]):
            windows = templates.windows(int(width))
            windows = windows.filter(widths[windows["owner"]] == width)
            id_cols = {"key": chunk["key"], "item_id": chunk["item_id"]}
            yield _with_source_columns(
                windows,
                **id_cols,
                item_words=pa.array(templates.lengths),
                width=pa.array(widths),
            )


def _document_windows(
    widths: Sequence[int], bloom: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        templates = Templates(chunk["text"])
        for width in widths:
            yield _with_source_columns(
                templates.windows(width, partial(_might_contain, bloom)),
                key=chunk["key"],
            )


def _with_source_columns(
    windows: pa.RecordBatch, **columns: pa.Array
) -> pa.RecordBatch:
    """Replace each window's `owner` index with the given columns of its source text."""
    for name, values in columns.items():
        windows = windows.append_column(name, values.take(windows["owner"]))
    return windows.drop_columns("owner")


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each window hash sets three bits of one 64-bit word."""
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
            for shift in _BLOOM_SHIFTS
        )
    )
    nonzero_words = (
        windows.groupBy(F.pmod("window", _BLOOM_WORDS)).agg(F.bit_or(bitmask)).toArrow()
    )
    bloom = np.zeros(_BLOOM_WORDS, np.int64)
    bloom[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    words = bloom[hashes & (_BLOOM_WORDS - 1)]
    return (
        np.bitwise_and.reduce(
            [words >> (hashes >> shift & 63) for shift in _BLOOM_SHIFTS]
        )
        & 1
        == 1
    )
