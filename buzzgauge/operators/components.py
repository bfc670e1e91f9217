"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.operators.lookups import fits_broadcast, lookup_join
from buzzgauge.session import checkpoint_dataframe


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (`node`, `root`) rows for a two-column edge list, where the root is the component's smallest node.

    Roots themselves get no row. Large-star and small-star steps alternate (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), so a chain of n nodes takes about log n iterations.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    edges = checkpoint_dataframe(edges.filter(F.col("node") != F.col("root")))
    # The edge count never grows, so the broadcast size only needs to be checked once.
    can_broadcast = fits_broadcast(edges)
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )

    def get_min_neighbours(current_edges: DataFrame) -> DataFrame:
        return current_edges.groupBy("node").agg(F.min("root").alias("least"))

    while not _is_star_forest(edges):
        large_star = lookup_join(
            edges,
            get_min_neighbours(edges).toDF("root", "least"),
            ["root"],
            "left",
            can_broadcast,
        )
        large_star = large_star.select(
            "node", F.coalesce("least", "root").alias("root")
        )
        with_min_neighbour = lookup_join(
            large_star, get_min_neighbours(large_star), ["node"], small=can_broadcast
        )
        edges = checkpoint_dataframe(
            with_min_neighbour.select(relinked_node, "least")
            .toDF("node", "root")
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.select("node", F.lit(True).alias("has_root")).union(
        edges.select("root", F.lit(False))
    )
    node_stats = endpoints.groupBy("node").agg(
        F.bool_or("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return node_stats.filter("has_root AND links > 1").isEmpty()
