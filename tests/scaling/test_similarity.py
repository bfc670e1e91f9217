"""Shuffle behaviour of word vector construction when the vocabulary is too large to broadcast."""

from buzzgauge.models.similarity import build_word_vectors
from buzzgauge.operators.lookups import BROADCAST_LIMIT_SETTING
from buzzgauge.session import session_settings
from tests.building import post
from tests.comparing import assert_results_equal, get_physical_plan


def test_pairs_are_aggregated_once_and_frequent_words_are_broadcast(
    spark, data, no_broadcasts
):
    archive = data.archive(
        *[post(str(n), f"a{n % 4} b{n % 4} c{n % 30} d{n}") for n in range(120)]
    )

    def build_vectors(broadcast_limit: int):
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(broadcast_limit)}):
            return build_word_vectors(archive)

    full_broadcast = build_vectors(10**6).toArrow()
    partial_broadcast = build_vectors(1000)
    plan = get_physical_plan(partial_broadcast)
    assert "BroadcastHashJoin LeftAnti" in plan and "partial_count" not in plan
    assert full_broadcast.num_rows > 0
    assert_results_equal(partial_broadcast, full_broadcast)
    assert_results_equal(build_vectors(-1), full_broadcast)


def test_captions_without_word_pairs_produce_no_vectors(data):
    assert build_word_vectors(
        data.archive(post("1", "alone"), post("2", ""), post("3", None))
    ).isEmpty()
