"""Segment words into subword pieces using a lattice built with DataFrame operations.

Each word's substrings are joined to the piece table, the resulting edges are grouped by word, and the Viterbi
algorithm runs over them with Spark's `aggregate`.

For a unigram model, the path cost is the sum of the piece costs. For a BPE model, it is the sorted list of all merges
within the pieces, compared lexicographically. BPE always applies the best-ranked, leftmost merge available, so its
result is the path with the smallest such list, which the same algorithm finds exactly.
Single characters have zero cost in both cases, so the lattice needs no edges for them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.piece_model import PIECE_MARK, PieceModel

# Sentinel that terminates every merge list, so a path with an extra merge sorts before the same path without it.
_NO_MORE_MERGES = PIECE_MARK - 1


def with_best_paths(
    words: DataFrame, model: PieceModel, num_partitions: int
) -> DataFrame:
    """Add a `path` column with the piece records of the best segmentation of each multi-character `word`.

    Input rows must be distinct, and shorter words are dropped. Words are shuffled once. A word's edges stay in the
    same partition, and their number is bounded by the word's length.
    """
    start = F.col("start")
    end = F.col("end")
    max_piece_length = max(map(len, model.ids))
    substrings = (
        words.filter(F.length("word") > 1)
        .repartition(num_partitions, "word")
        .withColumn("end", F.explode(F.sequence(F.lit(2), F.length("word"))))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(end - max_piece_length, F.lit(0)), end - 2)
            ),
        )
        .withColumn("piece", F.substring("word", start + 1, end - start))
    )
    # The piece table is safe to broadcast because its size is bounded by the model file.
    joined = substrings.join(
        F.broadcast(words.sparkSession.createDataFrame(model.piece_table())),
        "piece",
        "left",
    )
    # Keep an edge for every character bigram, even without a matching piece, so Viterbi visits every end position.
    edges = joined.withColumn("size", end - start).filter(
        "step IS NOT NULL OR size = 2"
    )
    lattices = edges.groupBy(words.columns).agg(
        F.sort_array(F.collect_list(F.struct(end, start, "size", "step"))).alias(
            "edges"
        ),
        F.max("size").alias("longest_edge"),
    )
    piece_records = F.filter(
        _viterbi(model.is_unigram), lambda entry: entry >= PIECE_MARK
    )
    return lattices.select(*words.columns, piece_records.alias("path"))


def _viterbi(is_unigram: bool) -> Column:
    """Run Viterbi over `edges`, sorted by end position with the bigram edge last at each position.

    A path is an array of its cost followed by its piece records, so the smallest array is the best path.
    Element n of the state is the best path so far ending n positions before the current end. Spark copies the state
    at every step, so the lookback is limited to the longest edge.
    """

    def relax(state: Column, edge: Column) -> Column:
        prefix = state[edge.size]
        if is_unigram:
            records = F.array_append(
                F.slice(prefix, 2, F.size(prefix)), edge.step[1] + edge.start
            )
            candidate = F.array_prepend(records, prefix[0] + edge.step[0])
        else:
            candidate = F.sort_array(
                F.concat(
                    prefix, F.transform(edge.step, lambda entry: entry + edge.start)
                )
            )
        best_path = F.least(state[0], F.when(edge.step.isNotNull(), candidate))
        shift = (edge.size == 2).cast("int")
        return F.concat(
            F.array_repeat(best_path, 1 + shift),
            F.slice(state, 2, F.col("longest_edge") - shift),
        )

    empty_path = F.lit([0 if is_unigram else _NO_MORE_MERGES])
    return F.aggregate(
        "edges", F.array_repeat(empty_path, 3).cast("array<array<bigint>>"), relax
    )[0]
