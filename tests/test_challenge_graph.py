"""Tests that compare challenge graph algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from buzzgauge.operators.challenge_graph import (
    build_graph,
    find_communities,
    build_community_edges,
    compute_pagerank,
    compute_pair_affinity,
)
from buzzgauge.operators.components import connected_components
from buzzgauge.plans.challenges import challenge_influence_rank
from buzzgauge.plans.shared_sql import with_shared_ctes
from tests.building import post
from tests.comparing import rows, run_sql


def shared_posts(posts: list[set[str]]) -> Counter:
    return Counter(
        pair for challenge_ids in posts for pair in permutations(challenge_ids, 2)
    )


def assert_page_rank(result, posts: list[set[str]]) -> None:
    nodes = sorted(set().union(*posts))
    pair_counts = shared_posts(posts)
    weights = np.array([[pair_counts[a, b] for b in nodes] for a in nodes], dtype=float)
    transitions = np.array(
        [
            row / row.sum() if row.any() else np.full(len(nodes), 1 / len(nodes))
            for row in weights
        ]
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    actual = rows(result)
    assert [row[:2] for row in actual] == list(
        zip(nodes, np.count_nonzero(weights, axis=1))
    )
    assert [row[2] for row in actual] == pytest.approx(scores, rel=1e-7)


def test_pagerank_matches_reference_on_sample_data(spark, sample_dir):
    posts = defaultdict(set)
    membership_sql = with_shared_ctes(
        "SELECT id, challenge_id FROM archived_challenges WHERE id IS NOT NULL"
    )
    for post_id, challenge_id in rows(run_sql(membership_sql, sample_dir)):
        posts[post_id].add(challenge_id)
    assert_page_rank(challenge_influence_rank(spark, sample_dir), list(posts.values()))


def test_pagerank_handles_overlapping_hubs_and_isolated_nodes(data):
    posts = [set("abcde"), set("cdef"), set("efg"), set("ag"), set("z")]
    archive = data.archive(
        *[
            post(str(n), challenges=sorted(challenge_ids))
            for n, challenge_ids in enumerate(posts)
        ]
    )
    assert_page_rank(compute_pagerank(build_graph(archive, wide_post=2)), posts)


def test_pagerank_handles_too_many_challenges_to_broadcast(data, no_broadcasts):
    posts = [{"centre", f"c{n}"} for n in range(400)] + [{"c0", "c1"}]
    archive = data.archive(
        *[
            post(str(n), challenges=sorted(challenge_ids))
            for n, challenge_ids in enumerate(posts)
        ]
    )
    assert_page_rank(compute_pagerank(build_graph(archive)), posts)


def test_pair_counts_are_exact_for_mixed_wide_and_narrow_posts(data, no_broadcasts):
    rng = random.Random(5)
    posts = [set(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(25)]
    records = [
        post(str(n), challenges=[challenge_id])
        for n, challenge_ids in enumerate(posts)
        for challenge_id in challenge_ids
    ]
    expected = sorted(
        (a, b, count)
        for (a, b), count in shared_posts(posts).items()
        if a < b and count >= 2
    )
    graph = build_graph(data.archive(*records), wide_post=4)
    pairs = rows(compute_pair_affinity(graph))
    assert [row[:3] for row in pairs] == expected
    assert find_connected_components(
        rows(build_community_edges(graph, 0.4))
    ) == find_connected_components(row[:2] for row in pairs if row[-1] >= 0.4)


def find_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in (frozenset(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components


def test_two_posts_sharing_thousands_of_challenges_scale_linearly(data):
    size = 20_000
    spam = [
        post(post_id, challenges=[f"c{n:05}" for n in range(size)])
        for post_id in ("spam", "more spam")
    ]
    # The first challenge is too popular to reach the affinity threshold. Every tenth also appears alone in a post.
    single_challenge_posts = [
        post(f"own {n}", challenges=[f"c{n:05}"]) for n in range(0, size, 10)
    ]
    graph = build_graph(
        data.archive(
            *spam,
            *single_challenge_posts,
            *[post(str(n), challenges=["c00000"]) for n in range(40)],
        )
    )

    assert (
        graph.ties.count()
        + graph.crowds.overlaps.count()
        + build_community_edges(graph, 0.05).count()
        <= size
    )
    actual = rows(
        find_communities(graph).groupBy("community_id", "community_size").count()
    )
    assert actual == [("c00000", 1, 1), ("c00001", size - 1, size - 1)]
    ranks = compute_pagerank(graph).select(
        "neighbours", F.round(F.col("score") * size, 6)
    )
    assert rows(ranks.distinct()) == [(size - 1, 1.0)]


def test_post_with_thousands_of_challenges_is_not_expanded_into_pairs(data):
    wide_post = post("all", challenges=[f"c{n}" for n in range(20_000)])
    graph = build_graph(data.archive(wide_post, post("two", challenges=["c1", "c2"])))
    assert graph.ties.count() == 1
    assert rows(compute_pair_affinity(graph)) == [("c1", "c2", 2, 2, 2, 1.0)]


def test_each_long_chain_forms_one_connected_component(spark):
    def permute_id(node_id):
        return node_id * 7919 % 1009

    edges = (
        spark.range(1000)
        .filter("id != 499")
        .select(permute_id(F.col("id")), permute_id(F.col("id") + 1))
    )
    chains = [
        [permute_id(n) for n in node_ids] for node_ids in (range(500), range(500, 1001))
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert rows(connected_components(edges.toDF("a", "b"))) == expected
