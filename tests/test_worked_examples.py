"""Test the predefined queries on small datasets against hand-computed results, covering ties, nulls and thresholds."""

import pytest

from buzzgauge.plans import (
    baselines,
    challenges,
    ingestion,
    keywords,
    leaderboards,
    live,
    outliers,
    topics,
)
from tests.building import DAY, HOUR, MINUTE, at, day, make_message, post
from tests.comparing import rows

QUARTER_HOUR = 15 * MINUTE
INT64_MAX = 2**63 - 1


def make_archive_rows(*posts: dict | None, day_offset: int = 0) -> list[tuple]:
    return [(day(day_offset), value) for value in posts]


def test_word_history_stats(spark, data):
    posts = [
        post("1", "a a b"),
        *[post("2", "a", QUARTER_HOUR)] * 3,
        post(None, "a c"),
        post("3", "a", None),
    ]
    assert rows(
        baselines.word_history_stats(
            spark, data.folder(post_archive=make_archive_rows(*posts))
        )
    ) == [
        ("a", 2, at(2 * QUARTER_HOUR), 2.0, pytest.approx(2**0.5)),
        ("b", 1, at(QUARTER_HOUR), 1.0, None),
    ]


def test_baseline_drift(spark, data):
    stats = [
        (None, "a", 0.5, 1.0),
        (day(0), "a", 9.0, 9.0),
        (day(1), "a", 1.0, 0.0),
        (day(1), "a", 1.0, 2.0),
    ]
    stats += [(day(0), "b", 2.0, 0.0), (day(0), "b", 1.0, 8.0)]
    assert rows(baselines.baseline_drift(spark, data.folder(word_stats=stats))) == [
        ("a", None, 0.5, 3.0, day(1), 1.0, 6.0, True),
        ("b", day(0), 2.0, 2.0, day(0), 2.0, 2.0, False),
    ]


def test_outlier_top_posts(spark, data):
    # `a` meets its threshold (1 + 2.5 * 2) exactly, `b` is one mention short, and the mean of `c` is below the minimum.
    stats = [
        (day(0), "a", 1.0, 2.0),
        (day(0), "b", 2.0, 0.0),
        (day(0), "c", 0.99, 0.0),
        (day(0), "d", 1.0, 0.0),
    ]
    likes = [("9", 5), ("10", 5), ("2", 1), ("2", 7), ("3", 0)]
    posts = [
        *(post(post_id, "a", likes=n) for post_id, n in likes),
        post("1", "a b c d", likes=None),
        post("4", "d"),
    ]
    assert rows(
        outliers.outlier_top_posts(
            spark, data.folder(post_archive=make_archive_rows(*posts), word_stats=stats)
        )
    ) == [
        ("a", at(0), 1, "2", 7),
        ("a", at(0), 2, "10", 5),
        ("a", at(0), 3, "9", 5),
        ("d", at(0), 1, "4", 0),
        ("d", at(0), 2, "1", None),
    ]


def test_outlier_author_concentration(spark, data):
    posts = [
        *(post("1", "a", user=user) for user in ["9", "9", "10", "10", None]),
        post("2", "b", user=None),
    ]
    input_dir = data.folder(
        post_archive=make_archive_rows(*posts),
        word_stats=[(None, "a", 5.0, 0.0), (None, "b", 1.0, 0.0)],
    )
    actual = rows(outliers.outlier_author_concentration(spark, input_dir))
    assert actual == [("a", at(0), 5, 2, "10", 0.4), ("b", at(0), 1, 0, None, 0.0)]


def test_challenge_activity_outliers(spark, data):
    # Daily post counts of 1, 3 and 5 have mean 3 and standard deviation 2, so the threshold is 8.
    counts = {
        ("x", 0): 1,
        ("x", 1): 3,
        ("x", 5): 5,
        ("x", 9): 8,
        ("y", 0): 1,
        ("y", 1): 3,
        ("y", 5): 5,
        ("y", 9): 7,
    }
    posts = [
        post(second=day_offset * DAY, challenges=[name, name])
        for (name, day_offset), n in counts.items()
        for _ in range(n)
    ]
    actual = rows(
        outliers.challenge_activity_outliers(
            spark, data.folder(post_archive=make_archive_rows(*posts))
        )
    )
    assert actual[::2] == [
        (day(0), "x", 1, 0, 0.0, 0.0, 0),
        (day(1), "x", 3, 1, 1.0, 0.0, 1),
        (day(5), "x", 5, 2, 2.0, pytest.approx(2**0.5), 0),
        (day(9), "x", 8, 3, 3.0, 2.0, 1),
    ]
    assert actual[-1] == (day(9), "y", 7, 3, 3.0, 2.0, 0)


def test_rising_words(spark, data):
    counts = [
        (13, "b", 1),
        (7, "a", 1),
        (13, "c", 2),
        (13, "c", 1),
        (6, "c", 1),
        (13, "flat", 4),
        (0, "flat", 4),
    ]
    counts = [
        (day(day_offset), word, count)
        for day_offset, word, count in [*counts, (-1, "a", 99)]
    ] + [(None, "undated", 9)]
    actual = rows(outliers.rising_words(spark, data.folder(word_counts=counts)))
    assert actual == [(1, "c", 3, 1, 2.0), (2, "a", 1, 0, 2.0), (3, "b", 1, 0, 2.0)]


def test_new_word_surges(spark, data):
    posts = [
        post("1", "new"),
        *[post("1", "new counted judged", QUARTER_HOUR)] * 3,
        *[post("1", "new", HOUR)] * 3,
    ]
    posts += [post("1", "twice"), post("1", "twice"), post(None, "twice")]
    history_tables = {
        "word_counts": [(None, "counted", 0)],
        "word_stats": [(None, "judged", 0.0, 0.0)],
    }
    actual = rows(
        outliers.new_word_surges(
            spark, data.folder(post_archive=make_archive_rows(*posts), **history_tables)
        )
    )
    assert actual == [("new", at(0), at(QUARTER_HOUR), 3, 7)]


def test_musician_momentum(spark, data):
    likes = [
        ("", 0, 2),
        ("", 2, 4),
        ("", 3, 8),
        ("", 6, 3),
        ("", 6, None),
        (None, 0, 1),
    ]
    likes += [
        ("huge", 0, INT64_MAX),
        ("huge", 0, INT64_MAX),
        ("huge", 1, 7),
        ("huge", 4, 1),
    ]
    posts = [
        post(second=day_offset * DAY, music=name, likes=n)
        for name, day_offset, n in likes
    ]
    assert rows(
        leaderboards.musician_momentum(
            spark, data.folder(post_archive=make_archive_rows(*posts))
        )
    ) == [
        (day(0), "", 2, 0, None),
        (day(0), "huge", None, 0, None),
        (day(1), "huge", None, 0, None),
        (day(2), "", 6, 0, None),
        (day(3), "", 12, 2, 6.0),
        (day(4), "huge", 1, None, None),
        (day(6), "", 3, 12, 0.25),
    ]


def test_daily_top_posts(spark, data):
    posts = [post(f"p{n:02}", likes=5) for n in range(21)]
    posts += [
        *(post("z", likes=n) for n in (1, 9, None)),
        post("z", second=DAY),
        post(None, likes=99),
    ]
    assert rows(
        leaderboards.daily_top_posts(
            spark, data.folder(post_archive=make_archive_rows(*posts))
        )
    ) == [
        (day(0), 1, "z", 9, 2),
        *[(day(0), n + 2, f"p{n:02}", 5, 1) for n in range(19)],
        (day(1), 1, "z", 0, 1),
    ]


def test_commerce_rollup_returns_grand_total_when_all_timestamps_are_null(spark, data):
    input_dir = data.folder(post_archive=make_archive_rows(post(second=None)))
    assert rows(leaderboards.commerce_engagement_rollup(spark, input_dir)) == [
        (None, None, 0, 0, None, None)
    ]


def test_keyword_context_words(spark, data):
    posts = [
        *[post("1", "k z")] * 2,
        post("2", "k  b a a", None),
        post("3", "a"),
        post("4", "lone"),
        post(None, "k b"),
    ]
    input_dir = data.folder(
        post_archive=make_archive_rows(*posts),
        keyword_subscriptions=[(1, "k"), (2, "k"), (3, "lone"), (4, None)],
    )
    assert rows(keywords.keyword_context_words(spark, input_dir)) == [
        ("k", 1, "z", 2, pytest.approx(2 * 5 / (3 * 2))),
        ("k", 2, "a", 1, pytest.approx(5 / (3 * 2))),
        ("k", 3, "b", 1, pytest.approx(5 / 3)),
    ]


def test_keyword_top_authors(spark, data):
    likes = [
        ("1", "top", 3),
        ("1", "top", 4),
        ("2", "top", 1),
        ("3", None, 99),
        ("4", "unmeasured", None),
    ]
    posts = [
        post(post_id, "k", user=user, likes=n)
        for post_id, user, n in likes + [("5", u, 2) for u in "edcba"]
    ]
    input_dir = data.folder(
        post_archive=make_archive_rows(*posts),
        keyword_subscriptions=[(1, "k"), (1, "k"), (2, "K")],
    )
    actual = rows(keywords.keyword_top_authors(spark, input_dir))
    assert actual == [
        ("k", 1, "top", 2, 5),
        *[("k", rank, user, 1, 2) for rank, user in enumerate("abcd", 2)],
    ]


def test_subscriber_daily_digest(spark, data):
    posts = [
        post("1", "a b", likes=3),
        post("1", "b", likes=5),
        post("2", "a", user=None, likes=None),
    ]
    posts += [
        post("3", "other"),
        post("4", None),
        post(None, "a"),
        post("5", "other", DAY),
    ]
    input_dir = data.folder(
        post_archive=make_archive_rows(*posts),
        keyword_subscriptions=[(1, "a"), (1, "a"), (1, "b"), (2, None)],
    )
    assert rows(keywords.subscriber_daily_digest(spark, input_dir)) == [
        (1, day(0), 2, 1, 5, 0.5),
        (1, day(1), 0, 0, 0, 0.0),
        (2, day(0), 0, 0, 0, 0.0),
        (2, day(1), 0, 0, 0, 0.0),
    ]


def test_archive_quality_report(spark, data):
    mismatched_author_post = post("1", " ", DAY - 1)
    mismatched_author_post["itemInfos"]["authorId"] = "someone else"
    posts = [
        None,
        mismatched_author_post,
        post("1", "", DAY),
        post("1", "a", None, likes=None),
        post("2", "a", 2**31),
    ]
    actual = rows(
        ingestion.archive_quality_report(
            spark, data.folder(post_archive=make_archive_rows(*posts))
        )
    )
    assert actual == [(day(0), 5, 1, 1, 3, 2, 2, 1, 1, 2)]


def test_topic_health_report(spark, data):
    valid_post = post(second=0.9)
    null_timestamp_post = post(second=None)
    messages = [
        make_message(7, valid_post, second=900.9),
        make_message(3, valid_post, second=901),
        make_message(5, None),
        make_message(6, "[1]"),
    ]
    messages += [
        make_message(9, null_timestamp_post, second=HOUR),
        make_message(1, post(second=5), partition=1),
    ]
    assert rows(
        ingestion.topic_health_report(spark, data.folder(post_messages=messages))
    ) == [
        (0, at(0), 4, 2 * len(str(valid_post)) + 3, 3, 7, 2, 901, 1),
        (0, at(HOUR), 1, len(str(null_timestamp_post)), 9, 9, 0, None, 0),
        (1, at(0), 1, len(str(valid_post)), 1, 1, 0, -5, 0),
    ]


def test_challenges_are_linked_at_exact_similarity_threshold(spark, data):
    challenge_lists = (
        [["a", "b"]] * 2 + [["b"]] * 38 + [["c", "d"]] * 2 + [["d"]] * 39 + [["e", "f"]]
    )
    input_dir = data.folder(
        post_archive=make_archive_rows(
            *[post(str(n), challenges=names) for n, names in enumerate(challenge_lists)]
        )
    )
    assert rows(challenges.challenge_communities(spark, input_dir)) == [
        ("a", 2, "a", 2),
        ("b", 40, "a", 2),
        ("c", 2, "c", 1),
        ("d", 41, "d", 1),
        ("e", 1, "e", 1),
        ("f", 1, "f", 1),
    ]


def test_feedback_loop_baseline_uses_only_days_before_stream_start(spark, data):
    input_dir = data.folder(
        word_counts=[(day(-1), "a", 95), (day(0), "a", 9999)],
        post_archive=make_archive_rows(post("1", "a", -1), post("2", "a b", 0)),
        post_messages=[
            make_message(0, post("3", "a b", HOUR), second=DAY - 1),
            make_message(1, post(None, "a", DAY), second=DAY),
        ],
    )
    assert rows(live.detection_feedback_loop(spark, input_dir)) == [
        ("a", at(HOUR), 1, 1.0, 0.0, 1),
        ("a", at(DAY), 0, 1.0, 0.0, 0),
        ("b", at(HOUR), 1, 0.0, 0.0, 0),
    ]


def test_published_counts_json_payload(spark, data):
    posts = [
        post("9", "a"),
        post("10", "a", QUARTER_HOUR - 1),
        post("9", "a"),
        post(None, "b"),
    ]
    input_dir = data.folder(
        post_messages=[
            make_message(offset, value) for offset, value in enumerate(posts)
        ]
    )
    window_prefix = '{"window":{"start":"2024-01-01T00:00:00.000Z","end":"2024-01-01T00:15:00.000Z"},'
    assert rows(topics.count_topic_publish(spark, input_dir)) == [
        ("a", at(0), 3, window_prefix + '"ids":["10","9","9"],"TotalMentions":3}'),
        ("b", at(0), 0, window_prefix + '"ids":[],"TotalMentions":0}'),
    ]
