"""Challenge co-occurrence graph: pair affinity, communities and centrality.

Here a post is a distinct id, and its challenges are the union across all records with that id.

Pairs are enumerated only for *narrow* posts, where the number per challenge is bounded. For *wide* posts, challenges
with the same set of wide posts form a *group* (the `crowd` column), and only groups are compared. Any number of spam
posts with the same million challenges therefore take a few million rows, avoiding a quadratic blowup.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.operators.components import connected_components
from buzzgauge.operators.lookups import fits_broadcast, lookup_join, repeated_lookups
from buzzgauge.operators.posts import explode_challenges, with_post_facts
from buzzgauge.operators.relational import filter_not_null
from buzzgauge.session import checkpoint_dataframe, get_shuffle_partitions, materialize

# A post with more challenges than this is wide. The threshold affects the query plan, never the result.
WIDE_POST_THRESHOLD = 32

_PAIR_COLUMNS = ["challenge_a", "challenge_b"]
_GROUP_PAIR_COLUMNS = ["crowd_a", "crowd_b"]

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChallengeGroups:
    """Challenges grouped by the set of wide posts they appear in.

    A group's *hub* is whichever of its posts contains the most groups. `overlaps` lists, in both directions and
    including self-pairs, the pairs of groups that share a post other than the first group's hub. That covers
    all pairs that share at least two posts.
    """

    members: DataFrame  # id, challenge_id, size (number of challenges in the post)
    of_challenge: DataFrame  # challenge_id, crowd, hub, hub_size
    posts: DataFrame  # id, crowd
    overlaps: DataFrame  # crowd_a, crowd_b, wide_posts (number shared), shares_hub


@dataclass(frozen=True)
class ChallengeGraph:
    """Challenge co-occurrence graph. `ties` has one edge per pair that shares a narrow post, smaller id first."""

    nodes: DataFrame  # challenge_id, posts
    ties: DataFrame  # challenge_a, challenge_b, narrow_posts, wide_posts
    crowds: ChallengeGroups | None


def build_graph(
    posts: DataFrame, wide_post: int = WIDE_POST_THRESHOLD, least_posts: int = 1
) -> ChallengeGraph:
    """Build the challenge graph in one scan of the posts and materialize it in the shared directory.

    Challenges with fewer than `least_posts` posts get no edges. Edges with at least that many shared posts are unaffected.
    """
    members = materialize(
        explode_challenges(
            filter_not_null(with_post_facts(posts), "id"), "id"
        ).distinct()
    )
    nodes = checkpoint_dataframe(
        members.groupBy("challenge_id").agg(F.count("*").alias("posts"))
    )
    if least_posts > 1:
        members = lookup_join(
            members,
            nodes.filter(F.col("posts") >= least_posts),
            ["challenge_id"],
            "left_semi",
        )
    wide_posts = checkpoint_dataframe(
        members.groupBy("id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > wide_post)
    )
    if wide_posts.isEmpty():
        return ChallengeGraph(
            nodes,
            materialize(
                _build_narrow_edges(members).withColumn("wide_posts", F.lit(0))
            ),
            None,
        )
    groups = _build_challenge_groups(
        checkpoint_dataframe(lookup_join(members, wide_posts, ["id"]))
    )
    edges = _build_narrow_edges(lookup_join(members, wide_posts, ["id"], "left_anti"))
    return ChallengeGraph(
        nodes, materialize(_with_wide_post_counts(edges, groups)), groups
    )


def compute_pair_affinity(graph: ChallengeGraph) -> DataFrame:
    """Compute the Jaccard index of the post sets for each pair of challenges that shares at least two posts.

    Groups are expanded only if they share at least two posts, so every enumerated pair is part of the result.
    """
    pairs = _get_edge_pairs(graph)
    if graph.crowds:
        overlaps = _get_overlapping_groups(graph.crowds)
        side_a = lookup_join(
            _select_pair_side(graph.crowds.of_challenge, "a", "crowd"),
            overlaps,
            ["crowd_a"],
        )
        repartitioned = side_a.repartition(
            get_shuffle_partitions(side_a.sparkSession), "challenge_a"
        )
        wide_pairs = lookup_join(
            repartitioned,
            _select_pair_side(graph.crowds.of_challenge, "b", "crowd"),
            ["crowd_b"],
        )
        wide_only_pairs = wide_pairs.filter("challenge_a < challenge_b").join(
            graph.ties, _PAIR_COLUMNS, "left_anti"
        )
        pairs = pairs.unionByName(wide_only_pairs.select(pairs.columns))
    return _with_post_counts(pairs, graph).withColumn("jaccard", _jaccard())


def find_communities(graph: ChallengeGraph, min_jaccard: float = 0.05) -> DataFrame:
    """Find the connected components of pairs that meet `min_jaccard`, each labelled by its smallest challenge id."""
    roots = connected_components(build_community_edges(graph, min_jaccard)).toDF(
        "challenge_id", "community_id"
    )
    sizes = roots.groupBy("community_id").agg(
        (F.count("*") + 1).alias("community_size")
    )
    labelled = graph.nodes.join(roots, "challenge_id", "left").withColumn(
        "community_id", F.coalesce("community_id", "challenge_id")
    )
    return lookup_join(labelled, sizes, ["community_id"], "left").select(
        "challenge_id",
        "posts",
        "community_id",
        F.coalesce("community_size", F.lit(1)).alias("community_size"),
    )


def build_community_edges(graph: ChallengeGraph, min_jaccard: float) -> DataFrame:
    """Return a subset of the pairs that meet `min_jaccard`, with the same connected components as the full set.

    All members of two groups share the same wide posts, so their Jaccard index only decreases as a challenge's post
    count grows. A challenge linked to any group member by these posts is thus linked to the one with the fewest posts.
    """
    pairs = _with_post_counts(_get_edge_pairs(graph), graph)
    if graph.crowds:
        members = graph.crowds.of_challenge.join(graph.nodes, "challenge_id")
        representatives = members.groupBy("crowd").agg(
            F.min(F.struct("posts", "challenge_id")).alias("rarest")
        )
        representatives = _select_pair_side(
            representatives.select("crowd", "rarest.*"), "b", "crowd", "posts"
        )
        overlap_representatives = checkpoint_dataframe(
            _get_overlapping_groups(graph.crowds).join(representatives, "crowd_b")
        )
        wide_pairs = lookup_join(
            _select_pair_side(members, "a", "crowd", "posts"),
            overlap_representatives,
            ["crowd_a"],
        )
        pairs = pairs.unionByName(wide_pairs.select(pairs.columns))
    return pairs.filter(_jaccard() >= min_jaccard).select(_PAIR_COLUMNS)


def compute_pagerank(
    graph: ChallengeGraph, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank of each challenge, to a relative error of about `tolerance`."""
    edge_directions = [
        F.struct(F.col(a).alias("challenge_id"), F.col(b).alias("other_id"))
        for a, b in [_PAIR_COLUMNS, _PAIR_COLUMNS[::-1]]
    ]
    edges = graph.ties.select(
        F.inline(F.array(*edge_directions)), "narrow_posts", "wide_posts"
    )
    degree_terms = edges.selectExpr(
        "challenge_id", "narrow_posts AS weight", "bigint(wide_posts = 0) AS neighbours"
    )
    degree_terms = degree_terms.union(
        graph.nodes.select("challenge_id", F.lit(0), F.lit(0))
    )
    if graph.crowds:
        degree_terms = degree_terms.union(
            graph.crowds.members.selectExpr("challenge_id", "size - 1", "0")
        )
        degree_terms = degree_terms.union(
            _count_wide_neighbours(graph.crowds).selectExpr(
                "challenge_id", "0", "neighbours"
            )
        )
    # An isolated node is reached only by teleportation, whatever its degree; use 1 to avoid division by zero.
    nodes = degree_terms.groupBy("challenge_id").agg(
        F.greatest(F.sum("weight"), F.lit(1)).alias("degree"),
        F.sum("neighbours").alias("neighbours"),
    )
    nodes = checkpoint_dataframe(nodes)
    # Each iteration looks up one value per node and per wide post, so these tables bound the broadcast size.
    can_broadcast = fits_broadcast(nodes) and (
        not graph.crowds or fits_broadcast(graph.crowds.posts)
    )
    with repeated_lookups(
        edges.drop("wide_posts"), ["other_id"], can_broadcast
    ) as join_edges:
        visits = _solve_pagerank(
            nodes,
            partial(_propagate_to_neighbours, join_edges, graph.crowds, can_broadcast),
            damping,
            tolerance,
        )
    score = F.col("visits") / visits.agg(F.sum("visits")).scalar()
    return visits.select("challenge_id", "neighbours", score.alias("score"))


def _build_narrow_edges(members: DataFrame) -> DataFrame:
    challenge_lists = members.groupBy("id").agg(
        F.sort_array(F.collect_list("challenge_id")).alias("members")
    )
    side_a = challenge_lists.select(
        "members", F.posexplode("members").alias("place", "challenge_a")
    )
    challenge_b = F.explode(F.slice("members", F.col("place") + 2, F.size("members")))
    return (
        side_a.withColumn("challenge_b", challenge_b)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("narrow_posts"))
    )


def _build_challenge_groups(members: DataFrame) -> ChallengeGroups:
    """Group challenges by their set of wide posts, using a 128-bit hash of that set as the group id."""
    group_id = F.concat_ws(
        ":", *[F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "id"))) for seed in [1, 2]]
    )
    assignments = checkpoint_dataframe(
        members.groupBy("challenge_id").agg(group_id.alias("crowd"))
    )
    posts = checkpoint_dataframe(
        lookup_join(members, assignments, ["challenge_id"])
        .select("id", "size", "crowd")
        .distinct()
    )
    with_group_counts = lookup_join(
        posts, posts.groupBy("id").agg(F.count("*").alias("crowds")), ["id"]
    )
    hubs = with_group_counts.groupBy("crowd").agg(
        F.max(F.struct("crowds", "id", "size")).alias("hub")
    )
    hubs = checkpoint_dataframe(
        hubs.select(
            "crowd", F.col("hub.id").alias("hub"), F.col("hub.size").alias("hub_size")
        )
    )
    posts = posts.drop("size")

    non_hub_posts = (
        lookup_join(posts, hubs, ["crowd"])
        .filter("id != hub")
        .withColumnRenamed("crowd", "crowd_a")
    )
    repartitioned = non_hub_posts.repartition(
        get_shuffle_partitions(members.sparkSession), "crowd_a"
    )
    pair_counts = (
        lookup_join(repartitioned, posts.toDF("id", "crowd_b"), ["id"])
        .groupBy(*_GROUP_PAIR_COLUMNS, "hub")
        .count()
    )
    overlaps = _with_shares_hub(pair_counts, posts).selectExpr(
        *_GROUP_PAIR_COLUMNS, "count + int(shares_hub) AS wide_posts", "shares_hub"
    )
    return ChallengeGroups(
        members,
        checkpoint_dataframe(lookup_join(assignments, hubs, ["crowd"])),
        posts,
        checkpoint_dataframe(overlaps),
    )


def _with_shares_hub(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Add `shares_hub`: whether `crowd_b` is in the post `hub`."""
    hub_lookup = posts.toDF("hub", "crowd_b").withColumn("shares_hub", F.lit(True))
    return lookup_join(pairs, hub_lookup, ["hub", "crowd_b"], "left").fillna(
        False, ["shares_hub"]
    )


def _with_wide_post_counts(edges: DataFrame, crowds: ChallengeGroups) -> DataFrame:
    can_broadcast = fits_broadcast(crowds.of_challenge)
    side_a = _select_pair_side(
        crowds.of_challenge, "a", "crowd", "hub"
    ).withColumnRenamed("hub_a", "hub")
    edges = lookup_join(
        materialize(edges), side_a, ["challenge_a"], "left", can_broadcast
    )
    edges = lookup_join(
        edges,
        _select_pair_side(crowds.of_challenge, "b", "crowd"),
        ["challenge_b"],
        "left",
        can_broadcast,
    )
    edges = lookup_join(
        _with_shares_hub(edges, crowds.posts),
        crowds.overlaps.drop("shares_hub"),
        _GROUP_PAIR_COLUMNS,
        "left",
    )
    return edges.selectExpr(
        *_PAIR_COLUMNS,
        "narrow_posts",
        "coalesce(wide_posts, int(shares_hub)) AS wide_posts",
    )


def _count_wide_neighbours(crowds: ChallengeGroups) -> DataFrame:
    """Count each challenge's wide-post neighbours: the others in its hub, plus those that share only non-hub posts."""
    sizes = crowds.of_challenge.groupBy(F.col("crowd").alias("crowd_b")).count()
    non_hub_counts = lookup_join(
        crowds.overlaps.filter("NOT shares_hub"), sizes, ["crowd_b"]
    )
    non_hub_counts = non_hub_counts.groupBy(F.col("crowd_a").alias("crowd")).agg(
        F.sum("count").alias("elsewhere")
    )
    neighbours = (F.col("hub_size") - 1 + F.zeroifnull("elsewhere")).alias("neighbours")
    return lookup_join(crowds.of_challenge, non_hub_counts, ["crowd"], "left").select(
        "challenge_id", neighbours
    )


def _select_pair_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select `challenge_id` as `challenge_<side>`, and `columns` with the same suffix."""
    return df.select("challenge_id", *columns).toDF(
        *[f"{name}_{side}" for name in ["challenge", *columns]]
    )


def _get_edge_pairs(graph: ChallengeGraph) -> DataFrame:
    return graph.ties.selectExpr(
        *_PAIR_COLUMNS, "narrow_posts + wide_posts AS shared_posts"
    ).filter("shared_posts >= 2")


def _get_overlapping_groups(crowds: ChallengeGroups) -> DataFrame:
    return crowds.overlaps.filter("wide_posts >= 2").selectExpr(
        *_GROUP_PAIR_COLUMNS, "wide_posts AS shared_posts"
    )


def _with_post_counts(pairs: DataFrame, graph: ChallengeGraph) -> DataFrame:
    can_broadcast = fits_broadcast(graph.nodes)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            _select_pair_side(graph.nodes, side, "posts"),
            [f"challenge_{side}"],
            small=can_broadcast,
        )
    return pairs.select(*_PAIR_COLUMNS, "shared_posts", "posts_a", "posts_b")


def _jaccard() -> Column:
    return F.col("shared_posts") / (
        F.col("posts_a") + F.col("posts_b") - F.col("shared_posts")
    )


def _solve_pagerank(
    nodes: DataFrame, propagate: Transform, damping: float, tolerance: float
) -> DataFrame:
    """Add `visits`, the unnormalized PageRank score.

    With edge weights W and degrees D, visits = D x where (D - damping W) x = 1. Edges are undirected,
    so the matrix is symmetric and the conjugate gradient method applies, which needs far fewer iterations
    than power iteration. This variant uses one reduction per iteration (Chronopoulos and Gear, 1989).
    An `image` is a matrix-vector product. The largest residual bounds every node's relative error.
    """
    state = nodes.withColumns(
        {
            "x": F.lit(0.0),
            "residual": F.lit(1.0),
            "step": F.lit(0.0),
            "step_image": F.lit(0.0),
        }
    )
    x, residual, image, step, step_image = map(
        F.col, ["x", "residual", "image", "step", "step_image"]
    )
    preconditioned_residual = residual / F.col("degree")
    node_aggs = [
        F.sum(name).alias(name)
        for name in [*state.columns, "image"]
        if name != "challenge_id"
    ]
    global_aggs = [
        F.max(F.abs(residual)),
        F.sum(preconditioned_residual * residual),
        F.sum(preconditioned_residual * image),
    ]
    prev_rho = alpha = None
    while True:
        node_values = state.select("challenge_id", -damping * preconditioned_residual)
        messages = propagate(node_values).toDF("challenge_id", "image")
        # The other columns are non-null only in a node's own row, so summing preserves them without a join.
        terms = state.withColumn("image", residual).unionByName(
            messages, allowMissingColumns=True
        )
        state = checkpoint_dataframe(terms.groupBy("challenge_id").agg(*node_aggs))
        [(max_residual, rho, curvature)] = state.agg(*global_aggs).collect()
        if max_residual is None or max_residual <= tolerance:
            return state.withColumn("visits", x * F.col("degree"))
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - beta * rho / alpha) if alpha else rho / curvature
        prev_rho = rho
        state = state.withColumns(
            {
                "step": preconditioned_residual + beta * step,
                "step_image": image + beta * step_image,
            }
        )
        state = state.withColumns(
            {"x": x + alpha * step, "residual": residual - alpha * step_image}
        )


def _propagate_to_neighbours(
    join_ties: Transform, crowds: ChallengeGroups | None, small: bool, values: DataFrame
) -> DataFrame:
    """Map (node, value) rows to (node, term) rows that sum to each node's neighbour values, weighted by shared posts.

    For each member, a wide post contributes the sum of all its members' values minus that member's own.
    """
    edge_messages = join_ties(values.toDF("other_id", "value")).selectExpr(
        "challenge_id", "narrow_posts * value"
    )
    if not crowds:
        return edge_messages
    member_values = lookup_join(
        crowds.members,
        values.toDF("challenge_id", "value"),
        ["challenge_id"],
        small=small,
    )
    post_sums = member_values.groupBy("id").agg(F.sum("value").alias("post_sum"))
    wide_post_messages = lookup_join(
        member_values, post_sums, ["id"], small=small
    ).selectExpr("challenge_id", "post_sum - value")
    return edge_messages.union(wide_post_messages)
