"""Queries over the challenge co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.operators.challenge_graph import (
    build_graph,
    find_communities,
    compute_pagerank,
    compute_pair_affinity,
)
from buzzgauge.plans.shared_sql import with_shared_ctes
from buzzgauge.sources.inputs import read_input

_PAIRS_SQL = """
    members AS (SELECT DISTINCT id, challenge_id FROM archived_challenges WHERE id IS NOT NULL),
    sized AS (SELECT *, count(*) OVER (PARTITION BY challenge_id) AS posts FROM members),
    pairs AS (
        SELECT a.challenge_id AS challenge_a, b.challenge_id AS challenge_b, count(*) AS shared_posts,
            a.posts AS posts_a, b.posts AS posts_b
        FROM sized a JOIN sized b ON a.id = b.id AND a.challenge_id < b.challenge_id
        GROUP BY ALL HAVING shared_posts >= 2
    )
"""


def challenge_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score co-occurring challenges by Jaccard similarity, so a brand can track those related to its own."""
    return compute_pair_affinity(
        build_graph(read_input(spark, data_dir, "post_archive"), least_posts=2)
    )


CHALLENGE_PAIR_AFFINITY_SQL = with_shared_ctes(f"""
    WITH {_PAIRS_SQL} SELECT *, shared_posts / (posts_a + posts_b - shared_posts) AS jaccard FROM pairs
""")


def challenge_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-occurring challenges into connected components, so a trend with several names is counted once."""
    return find_communities(
        build_graph(read_input(spark, data_dir, "post_archive"), least_posts=2)
    )


CHALLENGE_COMMUNITIES_SQL = with_shared_ctes(f"""
    WITH RECURSIVE {_PAIRS_SQL},
    links AS (
        SELECT unnest([challenge_a, challenge_b]) AS here, unnest([challenge_b, challenge_a]) AS there
        FROM pairs WHERE 20 * shared_posts >= posts_a + posts_b - shared_posts
    ),
    reachable AS (
        SELECT challenge_id, posts, challenge_id AS member FROM sized
        UNION
        SELECT challenge_id, posts, there FROM reachable JOIN links ON here = member
    )
    SELECT challenge_id, posts, min(member) AS community_id, count(*) AS community_size FROM reachable GROUP BY ALL
""")


def challenge_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank challenges by PageRank in the co-occurrence graph."""
    return compute_pagerank(build_graph(read_input(spark, data_dir, "post_archive")))
