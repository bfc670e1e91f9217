"""Score texts with an n-gram language model trained on the corpus itself and smoothed by deleted interpolation.

No n-grams are pruned. A tenth of the training texts is held out (flagged `deleted`), and the interpolation weights
maximise their likelihood under the counts from the remaining texts. Scoring uses the counts from all training texts.
"""

from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.arrays import segment_sums
from buzzgauge.llm.blocks import encode_blocks
from buzzgauge.llm.columns import doc_id, sanitize_text
from buzzgauge.llm.gram_counts import NgramBlock, count_corpus_ngrams
from buzzgauge.llm.interpolation import (
    CorpusTotals,
    iter_estimates,
    fit_weights,
    grid_cells,
)
from buzzgauge.llm.routing import FAN_OUT
from buzzgauge.llm.words import split_on_whitespace

# A task needs about 15x a block's text size in memory. The block size affects the query plan, but never the results.
BLOCK_BYTES = 12 * 1024 * 1024

_HELD_OUT_ONE_IN = 10
_BYTES_PER_TOKEN = 6

_SCORE_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    trains: Column | None = None,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score each document's full text with a model trained on the rows where `trains` is true (default: all rows).

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or empty text has only
    the end token. Rows are not deduplicated. `order` must be between 1 and 4.

    Returns `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10
    probabilities `base_score` (add-one unigram baseline) and `score` (the model), and the model's `perplexity`. If
    there is no training text, every token maps to the unknown token and both scores are 0.
    """
    if not 1 <= order <= 4:
        raise ValueError("The order must be between 1 and 4.")
    is_training = F.lit(True) if trains is None else F.coalesce(trains, F.lit(False))
    # Split by text hash so that duplicates of a held-out text can't leak into the counts used to predict it.
    is_held_out = is_training & (F.xxhash64(sanitize_text()) % _HELD_OUT_ONE_IN == 0)
    flagged = docs.select(
        doc_id(), is_training.alias("trained"), is_held_out.alias("deleted"), "text"
    )
    # Scan held-out texts separately so they get their own blocks, and fitting only has to decode those.
    blocks = encode_blocks(
        flagged.filter("deleted").union(flagged.filter("NOT deleted")),
        _tokens,
        block_bytes,
    )

    split_sizes = blocks.select(F.inline(F.arrays_zip("rows", "lengths"))).groupBy(
        "rows.trained", "rows.deleted"
    )
    split_sizes = split_sizes.agg(
        F.count("*").alias("texts"), F.sum(F.col("lengths") + 1).alias("tokens")
    ).collect()
    num_shards = (
        sum(split.tokens for split in split_sizes) * _BYTES_PER_TOKEN // block_bytes + 1
    )
    # Count one order at a time to keep shuffle files small.
    counts_by_order = [
        count_corpus_ngrams(blocks, n, num_shards, fan_out).withColumn("n", F.lit(n))
        for n in range(1, order + 1)
    ]
    responses = reduce(DataFrame.union, counts_by_order)

    [(vocab_size,)] = counts_by_order[0].agg(F.sum("distinct_grams")).collect()
    totals = retained_totals = CorpusTotals(0, 0, vocab_size or 0)
    for split in (split for split in split_sizes if split.trained):
        totals = replace(
            totals,
            texts=totals.texts + split.texts,
            tokens=totals.tokens + split.tokens,
        )
        retained_totals = (
            retained_totals
            if split.deleted
            else replace(retained_totals, texts=split.texts, tokens=split.tokens)
        )
    weights = _fit_interpolation_weights(blocks, responses, order, retained_totals)

    def score_block(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _scores(
            NgramBlock(block_table.to_struct_array()[0]),
            block_responses,
            totals,
            weights,
        )

    scores = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokens(texts: pa.Array) -> pa.ListArray:
    return split_on_whitespace(pc.ascii_lower(texts))


def _fit_interpolation_weights(
    blocks: DataFrame, responses: DataFrame, order: int, retained_totals: CorpusTotals
) -> np.ndarray:
    """Aggregate all held-out tokens into a fixed-size histogram and fit the interpolation weights to it."""

    def count_cells(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = NgramBlock(block_table.to_struct_array()[0])
        chunks = iter_estimates(
            block.counts(block_responses, order, with_deleted=False),
            block.lengths,
            retained_totals,
        )
        cells = np.concatenate(
            [grid_cells(buckets, estimates) for buckets, estimates in chunks]
        )
        return pa.table(
            list(np.unique(cells[block.marked("deleted")], return_counts=True)),
            ["cell", "tokens"],
        )

    held_out_blocks = blocks.filter(F.exists("rows", lambda row: row.deleted))
    held_out_responses = responses.join(
        held_out_blocks.select("block"), "block", "left_semi"
    )
    cogrouped = held_out_blocks.groupBy("block").cogroup(
        held_out_responses.groupBy("block")
    )
    cell_counts = cogrouped.applyInArrow(count_cells, "cell bigint, tokens bigint")
    histogram = (
        cell_counts.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("cell")
    )
    return fit_weights(
        histogram["cell"].to_numpy(), histogram["tokens"].to_numpy(), order
    )


def _scores(
    block: NgramBlock, responses: pa.Table, totals: CorpusTotals, weights: np.ndarray
) -> pa.Table:
    counts = block.counts(responses, len(weights) - 1, with_deleted=True)
    chunks = iter_estimates(counts, block.lengths, totals)
    log_probs = np.concatenate(
        [
            np.log10((weights[:, buckets] * estimates).sum(axis=0))
            for buckets, estimates in chunks
        ]
    )
    base_log_probs = np.log10(
        (counts[0] + 1) / (totals.tokens + totals.distinct_tokens + 1)
    )
    return pa.table(
        {
            "doc_id": block.rows.field("doc_id"),
            "trained": block.rows.field("trained"),
            "n_tokens": block.lengths,
            "n_known": segment_sums(counts[0] > 0, block.lengths, np.int64),
            "train_tokens": np.full(len(block.lengths), totals.tokens),
            "base_score": segment_sums(base_log_probs, block.lengths),
            "score": segment_sums(log_probs, block.lengths),
        }
    )
