"""Cluster near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact verification.

Exact duplicates are merged first, so each *node* is a distinct text. Nodes that match on a band share a *bucket*.
A bucket's pairs are never materialized. Two passes find every edge that affects the clusters:

1. Each member is compared with its bucket's most central node, the *pivot*. This connects a cluster of close
   duplicates of any size in linear time.
2. Members still outside the pivot's cluster are compared with all members of other clusters, one bounded *tile*
   (the `table` column) at a time. Only this pass can be quadratic, when many texts are similar but don't match.

Pruning and verification both run on executors. Texts are grouped into *blocks* of related nodes (the `pile` column)
and are shuffled once per block they must be compared with, rather than once per pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    slice_by_size,
)
from buzzgauge.llm.columns import doc_id, map_texts, sanitize_text, text_hash
from buzzgauge.llm.minhash import SIGNATURE_TYPE, MinHash, filter_candidate_pairs
from buzzgauge.llm.words import CHUNK_BYTES, estimate_row_bytes
from buzzgauge.operators.components import connected_components
from buzzgauge.session import get_shuffle_partitions, materialize

DEFAULT_MINHASH = MinHash()
# Approximate maximum number of nodes per tile side or per block. Affects the execution plan, never the result.
TILE_SIZE = 1000
# When sizing a block, this many shingles count as one additional node.
_SHINGLES_PER_NODE = 300
_SEATS_AT_ONCE, _PAIRS_AT_ONCE = 20_000, 100_000

_CANDIDATE_SCHEMA = (
    "low_pile bigint, high_pile bigint, node bigint, partners array<bigint>"
)


def cluster_near_duplicates(
    docs_df: DataFrame, minhash: MinHash = DEFAULT_MINHASH, table_side: int = TILE_SIZE
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its cluster's lowest id) and `kept` (has that id).

    Null texts and texts without words match nothing. A row with a null id is never marked as kept.
    """
    clusters_df = _build_clusters(docs_df, minhash, table_side).select(
        "key", "n_shingles", "least.doc_id"
    )
    joined_df = docs_df.select(doc_id(), text_hash()).join(
        clusters_df.withColumnRenamed("doc_id", "least_id"), "key"
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(
        F.col("doc_id")
    )
    is_canonical = F.coalesce(F.col("doc_id") == component_id, F.lit(False))
    return joined_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, minhash: MinHash = DEFAULT_MINHASH, table_side: int = TILE_SIZE
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: one with the lowest id, or with a null id if all ids are null.

    Texts without words are not near-duplicates of each other, so they are only deduplicated on both id and text.
    """
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), _composite_key(text_hash(), doc_id())
    )
    is_blank = ~F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    canonical_df = _build_clusters(docs_df, minhash, table_side).filter(
        "key = least.key"
    )
    keys_df = canonical_df.select(
        _composite_key(F.col("key"), F.col("least.doc_id")), F.lit(True).alias("chosen")
    )
    flagged_df = keyed_df.dropDuplicates(["identity"]).join(keys_df, "identity", "left")
    return flagged_df.filter(F.col("chosen") | is_blank).select("row.*")


def _composite_key(hash_col: Column, id_col: Column) -> Column:
    """Combine text hash and id into one key. Unlike the hash alone, it avoids skew from heavily duplicated texts."""
    return F.concat(
        hash_col, F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")
    ).alias("identity")


def _build_clusters(docs_df: DataFrame, minhash: MinHash, table_side: int) -> DataFrame:
    """Return `key` and `n_shingles` per distinct text, with its cluster's minimum (`doc_id`, `key`) as `least`."""
    hashed_df = docs_df.select(
        doc_id(),
        text_hash(),
        map_texts(minhash.sign, "n_shingles bigint, signature binary").alias("s"),
    )
    distinct_df = hashed_df.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("s").alias("s")
    )
    nodes_df = materialize(
        distinct_df.select(
            F.monotonically_increasing_id().alias("node"), "key", "doc_id", "s.*"
        )
    )
    members_df = _bucket_members(nodes_df, minhash)
    blocks_df = _partition_texts(docs_df, nodes_df, members_df, table_side)
    find_edges = partial(_find_edges, blocks_df, minhash)

    roots_df = connected_components(
        find_edges(_assign_pivot_tiles(members_df, blocks_df))
    )
    cross_edges_df = find_edges(
        _assign_cross_cluster_tiles(_with_root(members_df, roots_df), table_side)
    )
    if not cross_edges_df.isEmpty():
        roots_df = connected_components(roots_df.union(cross_edges_df))

    labeled_df = _with_root(nodes_df.drop("signature"), roots_df)
    min_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    ).alias("least")
    return materialize(
        labeled_df.join(labeled_df.groupBy("root").agg(min_doc), "root").select(
            "key", "n_shingles", "least"
        )
    )


def _with_root(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    return rows.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _bucket_members(nodes_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `bucket`, `band`, `node` and `pivot` for all buckets with more than one node.

    A node's centrality is the sum of its buckets' sizes. It is highest for the original of many edited copies.
    """
    band_bytes = minhash.rows * SIGNATURE_TYPE.itemsize
    starts = range(1, minhash.bands * band_bytes, band_bytes)
    bands = [
        F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
        for start in starts
    ]
    bands_df = nodes_df.filter("n_shingles > 0").select(
        "node", F.posexplode(F.array(*bands)).alias("band", "bucket")
    )
    sizes_df = (
        bands_df.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members_df = materialize(bands_df.join(sizes_df, "bucket"))
    centrality_df = members_df.join(
        members_df.groupBy("node").agg(F.sum("size").alias("centrality")), "node"
    )
    pivots_df = centrality_df.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("pivot")
    )
    return materialize(members_df.join(pivots_df, "bucket").drop("size"))


def _partition_texts(
    docs_df: DataFrame, nodes_df: DataFrame, members_df: DataFrame, table_side: int
) -> DataFrame:
    """Partition members into blocks by their most central pivot, returning `node`, `signature`, `text` and `pile`."""
    assigned_df = nodes_df.join(
        members_df.groupBy("node").agg(F.max("pivot").node.alias("home")), "node"
    )
    node_weight = 1 + F.col("n_shingles") / _SHINGLES_PER_NODE
    counts_df = assigned_df.groupBy("home").agg(
        F.ceil(F.sum(node_weight) / table_side).alias("piles")
    )
    block_id = F.xxhash64("home", _hash_partition_id("piles")).alias("pile")
    blocks_df = assigned_df.join(counts_df, "home").select(
        _composite_key(F.col("key"), F.col("doc_id")), "node", "signature", block_id
    )
    texts_df = docs_df.select(_composite_key(text_hash(), doc_id()), sanitize_text())
    return materialize(
        texts_df.join(blocks_df, "identity")
        .dropDuplicates(["identity"])
        .drop("identity")
    )


def _hash_partition_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _assign_tiles(
    rows: DataFrame,
    table: list[Column | str],
    band: Column,
    asks: bool,
    also_asks: Column,
) -> DataFrame:
    """Assign nodes to tiles keyed by `table`. In a tile, each probe (`asks`) is compared with each non-probe target.

    `also_asks` marks nodes that also appear as probes, so that a pair of them is compared in one direction only.
    """
    metadata_cols = [
        band.alias("band"),
        F.lit(asks).alias("asks"),
        also_asks.alias("also_asks"),
    ]
    return rows.select(
        F.xxhash64(*table).alias("table"), "node", "root", *metadata_cols
    )


def _assign_pivot_tiles(members_df: DataFrame, piled: DataFrame) -> DataFrame:
    """Build one tile for each pivot and each block that contains members of its buckets."""
    targets_df = (
        members_df.select(F.col("pivot.node").alias("leader"), "node")
        .filter("leader != node")
        .distinct()
    )
    targets_df = targets_df.join(piled.select("node", "pile"), "node").withColumn(
        "root", F.col("node")
    )
    pivots_df = targets_df.selectExpr(
        "leader", "pile", "leader AS node", "leader AS root"
    ).distinct()
    assign = partial(
        _assign_tiles, table=["leader", "pile"], band=F.lit(-1), also_asks=F.lit(False)
    )
    return assign(pivots_df, asks=True).union(assign(targets_df, asks=False))


def _assign_cross_cluster_tiles(members_df: DataFrame, table_side: int) -> DataFrame:
    """Tile each multi-cluster bucket to compare the nodes outside its largest cluster with all of its members."""
    cluster_sizes_df = members_df.groupBy("bucket", "root").agg(
        F.count("*").alias("size")
    )
    buckets_df = cluster_sizes_df.groupBy("bucket").agg(
        F.max(F.struct("size", "root")).root.alias("main_root"),
        F.ceil((F.sum("size") - F.max("size")) / table_side).alias("asking_parts"),
        F.ceil(F.sum("size") / table_side).alias("parts"),
    )
    targets_df = materialize(
        members_df.drop("pivot").join(buckets_df.filter("asking_parts > 0"), "bucket")
    )
    is_outside_main_cluster = F.col("root") != F.col("main_root")

    def replicate(count_col: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1))
        )

    assign = partial(
        _assign_tiles, band=F.col("band"), also_asks=is_outside_main_cluster
    )
    replicated_df = replicate("parts", targets_df.filter(is_outside_main_cluster))
    probes_df = assign(
        replicated_df, ["bucket", _hash_partition_id("asking_parts"), "part"], asks=True
    )
    return probes_df.union(
        assign(
            replicate("asking_parts", targets_df),
            ["bucket", "part", _hash_partition_id("parts")],
            asks=False,
        )
    )


def _find_edges(piled: DataFrame, minhash: MinHash, seats: DataFrame) -> DataFrame:
    """Prune each tile's candidate pairs by signature, then verify the remaining pairs against their texts."""
    n_partitions = get_shuffle_partitions(seats.sparkSession)
    entry = F.struct("node", "root", "band", "asks", "also_asks", "pile", "signature")
    entries_df = seats.join(piled.drop("text"), "node").repartition(
        n_partitions, "table"
    )
    tiles_df = entries_df.groupBy("table").agg(F.collect_list(entry).alias("seats"))
    candidates_df = tiles_df.mapInArrow(
        partial(_prune_candidates, minhash, minhash.looks()), _CANDIDATE_SCHEMA
    )

    key_cols = ["low_pile", "high_pile"]
    adjacency_df = candidates_df.groupBy(*key_cols, "node").agg(
        F.flatten(F.collect_list("partners")).alias("partners")
    )
    texts_df = adjacency_df.join(piled.select("node", "text"), "node").repartition(
        n_partitions, *key_cols
    )
    groups_df = texts_df.groupBy(*key_cols).agg(
        F.collect_list(F.struct("node", "text", "partners")).alias("nodes")
    )
    return materialize(
        groups_df.mapInArrow(
            partial(_verify_candidates, minhash), "node bigint, other bigint"
        )
    )


def _prune_candidates(
    minhash: MinHash, looks: list, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            batch["seats"].value_lengths().to_numpy(), _SEATS_AT_ONCE
        ):
            yield from _prune_tiles(minhash, looks, batch["seats"][chunk])


def _prune_tiles(
    minhash: MinHash, looks: list, tiles: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    entries = tiles.flatten()
    tile_ids = parent_indices(tiles.value_lengths().to_numpy())
    names = ["node", "root", "band", "asks", "also_asks", "pile"]
    node, root, band, is_probe, is_also_probe, block = (
        entries.field(name).to_numpy(zero_copy_only=False) for name in names
    )
    signatures = minhash.signatures(entries.field("signature"))
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    targets_per_tile = np.bincount(tile_ids[targets], minlength=len(tiles))
    starts = lengths_to_offsets(targets_per_tile)[tile_ids[probes]]
    counts = targets_per_tile[tile_ids[probes]]
    for chunk in slice_by_size(counts, _PAIRS_AT_ONCE):
        left = np.repeat(probes[chunk], counts[chunk])
        right = targets[concat_ranges(starts[chunk], counts[chunk])]
        should_compare = (root[left] != root[right]) & (
            ~is_also_probe[right] | (node[left] < node[right])
        )
        left, right = filter_candidate_pairs(
            looks, signatures, left[should_compare], right[should_compare]
        )
        # A pair appears in the bucket of every band it shares. Deduplicate by emitting it only for the first band.
        is_first = (band[left] < 0) | (
            minhash.first_shared_band(signatures[left], signatures[right]) == band[left]
        )
        if is_first.any():
            yield from _to_adjacency_lists(node, block, left[is_first], right[is_first])


def _to_adjacency_lists(
    node: np.ndarray, block: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per node and block it is compared with. Only a pair's left node lists the other in `partners`."""
    unique_blocks, block_indices = np.unique(block, return_inverse=True)
    for src, dst, emit_neighbors in [(left, right, True), (right, left, False)]:
        group_keys = src * len(unique_blocks) + block_indices[dst]
        unique_keys, counts = np.unique(group_keys, return_counts=True)
        src_indices = unique_keys // len(unique_blocks)
        dst_blocks = unique_blocks[unique_keys % len(unique_blocks)]
        neighbors = node[dst[np.argsort(group_keys)]] if emit_neighbors else node[:0]
        yield pa.record_batch(
            {
                "low_pile": np.minimum(block[src_indices], dst_blocks),
                "high_pile": np.maximum(block[src_indices], dst_blocks),
                "node": node[src_indices],
                "partners": to_list_array(neighbors, counts * emit_neighbors),
            }
        )


def _verify_candidates(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for groups in (batch["nodes"] for batch in batches):
        sizes = segment_sums(
            estimate_row_bytes(groups.flatten().field("text")),
            groups.value_lengths().to_numpy(),
            np.int64,
        )
        for chunk in slice_by_size(sizes, CHUNK_BYTES):
            rows = groups[chunk].flatten()
            nodes, first_rows, probes = np.unique(
                rows.field("node").to_numpy(), return_index=True, return_inverse=True
            )
            neighbors = rows.field("partners")
            split_offsets = lengths_to_offsets(neighbors.value_lengths().to_numpy())[
                1:-1
            ]
            targets = np.split(
                np.searchsorted(nodes, neighbors.flatten().to_numpy()), split_offsets
            )
            edges = np.array(
                list(
                    minhash.confirm(
                        rows.field("text").take(first_rows), probes, targets
                    )
                ),
                int,
            ).reshape(-1, 2)
            yield pa.record_batch(
                {"node": nodes[edges[:, 0]], "other": nodes[edges[:, 1]]}
            )
