"""Unit tests for the batch operators, using inputs small enough to verify by hand."""

import datetime as dt
import math
import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from buzzgauge.functions.measures import OutlierRule
from buzzgauge.operators import (
    baselines,
    explanations,
    keywords,
    leaderboards,
    outliers,
    quality,
    tuning,
)
from buzzgauge.operators.mentions import (
    count_normalized_daily_mentions,
    count_daily_mentions,
    window_counts,
    collect_window_occurrences,
)
from buzzgauge.operators.posts import (
    compute_engagement_growth,
    flatten_posts,
    with_post_facts,
)
from buzzgauge.operators.relational import with_running_max
from buzzgauge.session import session_settings
from tests.building import DAY, HOUR, MINUTE, at, challenge, day, make_message, post
from tests.comparing import collect_records, rows

QUARTER_HOUR = 15 * MINUTE


def crowd(text: str, num_posts: int, second: int, **fields) -> list[dict]:
    return [
        post(f"{text}-{second}-{n}", text, second, **fields) for n in range(num_posts)
    ]


def newest(data, **stats_by_word):
    return baselines.select_baselines(
        data.table(
            "word_stats",
            [(day(-1), word, *stats) for word, stats in stats_by_word.items()],
        )
    )


def test_words_are_split_on_spaces_only_and_counted_once_per_post(data):
    archive = data.archive(
        post("1", "a  b a "), post("1", "A a\tb"), post("2", None), post(None, "a lone")
    )
    counts = rows(
        count_daily_mentions(with_post_facts(archive)), "words", "total_mentions"
    )
    assert counts == [("", 1), ("A", 1), ("a", 1), ("a\tb", 1), ("b", 1), ("lone", 0)]


def test_normalization_unifies_case_and_unicode_forms_and_drops_urls_and_handles(data):
    text = "#Café! CAFÉ it's @me (@you) HTTPS://x.example ... \U0001f389 4u"
    assert rows(
        count_normalized_daily_mentions(data.archive(post("1", text))),
        "words",
        "total_mentions",
    ) == [(word, 1) for word in ["4u", "café", "it's", "you"]]


def test_timestamps_are_truncated_and_null_when_out_of_range(data):
    timestamps = [
        0.0,
        1609804799.5,
        2.0**31 - 1,
        -0.1,
        2.0**31,
        math.nan,
        math.inf,
        None,
    ]
    archive = data.archive(
        *[
            {**post(str(n)), "time_stamp": timestamp}
            for n, timestamp in enumerate(timestamps)
        ]
    )
    dates = [date for _, date in rows(with_post_facts(archive), "id", "date")]
    assert (
        dates
        == [dt.date(1970, 1, 1), dt.date(2021, 1, 4), dt.date(2038, 1, 19)] + [None] * 5
    )


def test_window_end_is_exclusive_and_determines_date(data):
    archive = data.archive(
        post("9", "a", -1),
        post("10", "a", -QUARTER_HOUR),
        post("9", "a", -2),
        post("3", "a", 0),
    )
    assert rows(collect_window_occurrences(archive)) == [
        ("a", at(-QUARTER_HOUR), at(0), ["10", "9", "9"], 3, 2024, 1, 1),
        ("a", at(0), at(QUARTER_HOUR), ["3"], 1, 2024, 1, 1),
    ]


def test_flatten_posts_concatenates_challenges_and_sets_is_commerce_only_from_single_flag(
    data,
):
    challenges_by_post = {
        "none": None,
        "one": [challenge("1", "a", True), None, challenge("2")],
        "two": [challenge("1", "a", True), challenge("1", "a", True)],
    }
    flattened = flatten_posts(
        data.archive(
            *[
                post(post_id, challenges=entries)
                for post_id, entries in challenges_by_post.items()
            ]
        )
    )
    assert rows(flattened, "id", "challenge_id", "challenge_name", "is_commerce") == [
        ("none", "", "", None),
        ("one", "12", "a", True),
        ("two", "11", "aa", None),
    ]


def test_total_engagement_is_null_on_bigint_overflow(data):
    archive = data.archive(*crowd("a", 2, 0, likes=2**62, challenges=["c"]))
    assert rows(
        leaderboards.daily_engagement(with_post_facts(archive)), "total_engagement"
    ) == [(None,)]
    assert rows(
        leaderboards.aggregate_challenge_engagement(archive), "total_engagement"
    ) == [(None,)]
    assert set(
        rows(
            leaderboards.build_commerce_rollup(archive),
            "total_engagement",
            "avg_engagement",
        )
    ) == {(None, 2.0**62)}


def test_rolling_baselines_skip_missing_days_and_calendar_baselines_zero_fill_them(
    data,
):
    counts = data.series(a=[96, None, None, 288], b=[None] * 4 + [1])
    rolling = rows(
        baselines.rolling_baselines(counts).filter("words = 'a'"),
        "date",
        "avg_mentions",
        "std_mentions",
    )
    calendar = rows(
        baselines.compute_calendar_baselines(counts).filter("words = 'a'"),
        "date",
        "total_mentions",
        "avg_mentions",
    )
    assert rolling == [(day(0), 1.0, 0.0), (day(3), 2.0, pytest.approx(math.sqrt(2)))]
    assert [row[1:] for row in calendar] == [
        (96, 1.0),
        (0, 0.5),
        (0, 1 / 3),
        (288, 1.0),
        (0, pytest.approx(0.8)),
    ]


def test_select_baselines_treats_null_date_as_oldest_and_breaks_ties_by_highest_stats(
    data,
):
    stats = [
        (None, "a", 1.0, 5.0),
        (None, "a", 2.0, 0.0),
        (day(1), "a", 3.0, 1.0),
        (day(1), "a", 3.0, 2.0),
    ]
    table = data.table("word_stats", [*stats, (day(0), "a", 9.0, 9.0)])
    assert rows(baselines.select_baselines(table, "oldest")) == [("a", None, 2.0, 0.0)]
    assert rows(baselines.select_baselines(table, "newest")) == [
        ("a", day(1), 3.0, 2.0)
    ]
    with pytest.raises(ValueError, match="oldest"):
        baselines.select_baselines(table, "best")


def test_clipped_baselines_match_iterative_sigma_clipping(data):
    rng = random.Random(3)
    series = {
        f"w{n}": [int(rng.paretovariate(0.7)) for _ in range(rng.randint(1, 60))]
        for n in range(200)
    }
    series["ladder"] = [1] * 40 + [4**power for power in range(1, 25)]
    series["on_the_limit"] = [0] * 13 + [1, 1, 1, 1, 1, 2, 2, 2, 2, 3, 4, 5]

    def sigma_clip(values: list[int]) -> tuple[int, list[int]]:
        n = len(values)
        total = sum(values)
        sum_of_squares = sum(x * x for x in values)
        threshold = 25 * n * (n * sum_of_squares - total**2)
        inliers = [
            x
            for x in values
            if n * x <= total or 4 * (n - 1) * (n * x - total) ** 2 <= threshold
        ]
        if len(inliers) == n:
            return 0, values
        iterations, remaining = sigma_clip(inliers)
        return iterations + 1, remaining

    actual = collect_records(baselines.compute_clipped_baselines(data.series(**series)))
    assert len(actual) == len(series) and max(row["rounds"] for row in actual) > 20
    for row in actual:
        iterations, inliers = sigma_clip(series[row["words"]])
        assert (row["rounds"], row["days_kept"]) == (iterations, len(inliers))
        assert row["avg_mentions"] == pytest.approx(statistics.mean(inliers) / 96)


def test_moving_average_window_frame_is_configurable(data):
    counts = window_counts(
        data.archive(*crowd("a", 1, 0), *crowd("a", 3, HOUR), *crowd("a", 8, DAY))
    )
    smoothed = rows(
        baselines.compute_moving_average(counts, preceding=0, following=1),
        "window_end",
        "rolling_average",
    )
    assert [value for _, value in smoothed] == [2.0, 5.5, 8.0]


def test_outlier_rule_thresholds_are_inclusive(data):
    stats = newest(data, equal=(1.0, 2.0), below=(1.0, 2.001), rare=(0.999, 0.0))
    archive = data.archive(
        *[post(str(n), "equal below rare unknown") for n in range(6)]
    )
    flags = dict(
        rows(outliers.flag_outliers(window_counts(archive), stats), "words", "outlier")
    )
    assert flags == {"equal": 1, "below": 0, "rare": 0, "unknown": 0}
    assert rows(
        outliers.find_outliers(archive, stats, OutlierRule(factor=3, min_avg=0.5)),
        "words",
    ) == [("rare",)]


def test_outlier_episode_spans_midnight_and_ends_at_gap(data):
    archive = data.archive(
        *crowd("a", 3, -QUARTER_HOUR),
        *crowd("a", 3, 0),
        *crowd("a", 1, QUARTER_HOUR),
        *crowd("a", 2, 1800),
    )
    assert rows(
        outliers.merge_outlier_episodes(
            outliers.find_outliers(archive, newest(data, a=(2.0, 0.0)))
        )
    ) == [
        ("a", at(-QUARTER_HOUR), at(QUARTER_HOUR), 2, 6, 3, at(-QUARTER_HOUR)),
        ("a", at(1800), at(2700), 1, 2, 2, at(1800)),
    ]


def test_backtest_baseline_excludes_evaluated_day(data):
    flagged = outliers.backtest_outliers(
        data.archive(*crowd("a", 2, DAY)), data.series(a=[96, 9600, 9600])
    )
    assert rows(flagged) == [("a", at(DAY), 2, day(0), 1.0, 0.0, 1)]


def test_seasonal_outlier_threshold_is_inclusive(data):
    week_with_mean_2_and_stddev_2 = [0, 4, 0, 4, 2, 4, 0]
    posts = [
        p
        for n, num_posts in enumerate([*week_with_mean_2_and_stddev_2, 7])
        for p in crowd("a", num_posts, n * DAY)
    ]
    archive = data.archive(*posts, *crowd("a", 50, 6 * DAY + HOUR))
    assert rows(outliers.find_seasonal_outliers(archive)) == [
        ("a", at(7 * DAY), 7, 2.0, 2.0, 1)
    ]


def test_volume_adjusted_outliers_ignore_proportional_traffic_growth(data):
    yesterday = [*crowd("a", 1, 0), *crowd("b", 9, 0)]
    archive = data.archive(
        *yesterday,
        *crowd("a", 10, DAY),
        *crowd("b", 90, DAY),
        *crowd("a", 10, DAY + HOUR),
    )
    flagged = outliers.find_volume_adjusted_outliers(archive).filter("words = 'a'")
    actual = rows(flagged, "window_start", "expected_mentions", "outlier")
    assert [row[1:] for row in actual] == [(0, 0), (10, 0), (1, 1)]


def test_threshold_sweep_reports_every_combination_without_baselines(data):
    actual = rows(
        tuning.sweep_thresholds(
            data.archive(post()), newest(data), factors=[1, 2], floors=[0.5]
        )
    )
    assert actual == [(1.0, 0.5, 0, 0, 0), (2.0, 0.5, 0, 0, 0)]


def test_rank_changes_include_previous_position_outside_top_k(data):
    first_day_posts = [post(name, likes=5, challenges=[name]) for name in "abc"]
    archive = data.archive(
        *first_day_posts,
        post("x", "", DAY, challenges=["c"]),
        post("y", "", 3 * DAY, challenges=["c"]),
    )
    rank_changes = leaderboards.compute_challenge_rank_changes(archive, k=1)
    assert rows(
        rank_changes, "date", "challenge_id", "previous_position", "places_gained"
    ) == [
        (day(0), "a", None, None),
        (day(1), "c", 3, 2),
        (day(3), "c", None, None),
    ]


def test_engagement_growth_compares_snapshots_across_missing_days(data):
    snapshots = [
        (0, 1),
        (0.5, 4),
        (HOUR, 10),
        (3 * DAY + HOUR, 82),
        (3 * DAY + HOUR + 1, 81),
    ]
    growth = compute_engagement_growth(
        data.archive(
            *[post("p", "", second, likes=likes) for second, likes in snapshots]
        )
    )
    assert rows(growth, "previous_seen_at", "gain", "gain_per_hour") == [
        (at(0), 6, 6.0),
        (at(HOUR), 72, 1.0),
        (at(3 * DAY + HOUR), -1, -3600.0),
    ]


def test_keyword_series_zero_fills_windows_without_mentions(data):
    archive = data.archive(
        post("1", "Sale", 0),
        post("2", "sale Sale!", QUARTER_HOUR),
        post(None, None, DAY + QUARTER_HOUR),
    )
    matched_series, unmatched_series = (
        rows(
            keywords.build_keyword_series(archive, word),
            "window_start",
            "total_mentions",
        )
        for word in ("Sale", "x")
    )
    assert matched_series == [(at(n * QUARTER_HOUR), int(n == 0)) for n in range(98)]
    assert unmatched_series == [(at(n * QUARTER_HOUR), 0) for n in range(98)]


def test_post_is_late_from_exactly_15_minutes_after_window_end(data):
    event_times = [1799, 5, 1800, 899, 900]
    messages = [
        make_message(9 - n, post(str(n), second=event_time), second=n)
        for n, event_time in enumerate(event_times)
    ]
    assert rows(
        quality.late_posts(data.table("post_messages", messages)),
        "id",
        "seconds_behind",
    ) == [("3", 901)]


def test_running_max_carries_across_range_partitions(spark):
    numbers = spark.range(500).withColumn(
        "value", F.pmod(F.hash("id"), F.lit(200)) + F.col("id")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows(with_running_max(numbers, "value", ["id"], "front"))
    assert [running_max for *_, running_max in actual] == [
        None,
        *accumulate((value for _, value, _ in actual[:-1]), max),
    ]


def test_crossing_time_is_when_count_first_reaches_threshold(data):
    archive = data.archive(
        *[post("1", "a", second) for second in (700, 5, 60, 60.9, QUARTER_HOUR)],
        post(None, "a", 1),
    )
    outliers_df = outliers.find_outliers(archive, newest(data, a=(1.0, 0.5)))
    assert rows(
        explanations.compute_threshold_crossing_times(archive, outliers_df)
    ) == [("a", at(0), 4, 2.25, at(60), QUARTER_HOUR - 60)]


def test_contributing_challenges_exclude_challenge_present_in_every_post(data):
    surge = crowd("a", 4, 0, challenges=["everywhere", "cause", "cause", None])
    archive = data.archive(
        *surge,
        *crowd("b", 4, 0, challenges=["everywhere"]),
        post(None, "a", challenges=["cause"]),
    )
    outliers_df = outliers.find_outliers(archive, newest(data, a=(1.0, 0.0)))
    assert rows(explanations.get_top_contributing_challenges(archive, outliers_df)) == [
        ("a", at(0), 1, "cause", 4, 4, 2.0)
    ]


def test_calibration_includes_windows_and_words_without_mentions(data):
    mentions = [6, 2, 2, 0]
    posts = [
        p
        for n, num_posts in enumerate(mentions)
        for p in crowd("a", num_posts, n * QUARTER_HOUR)
    ]
    archive = data.archive(*posts, post("quiet", None, 3 * QUARTER_HOUR))
    stats = newest(data, a=(1.0, 0.0), rare=(0.5, 0.0), silent=(3.0, 2.0))
    assert rows(tuning.calibrate_baselines(archive, stats, windows_per_alert=4)) == [
        ("a", 1.0, 0.0, 2.5, pytest.approx(statistics.stdev(mentions)), 1.0, 0.75, 3),
        ("silent", 3.0, 2.0, 0.0, 0.0, 8.0, 0.0, 1),
    ]


def test_longer_lateness_limit_drops_fewer_posts(data):
    posts = [
        post("1", "a", HOUR),
        post("2", "a b a", 0),
        post(None, "a", 2 * QUARTER_HOUR),
        post("3", "a", HOUR),
    ]
    result = tuning.sweep_lateness_limits(
        data.messages(*posts, post(second=None), "cut {"), minutes=[15, 45, 46]
    )
    assert rows(result) == [(15, 2, 2, 0.5), (45, 1, 2, 0.25), (46, 0, 0, 0.0)]


def test_outage_spanning_midnight_is_detected_despite_earlier_outage(data):
    volumes = {
        day_offset * DAY + second: 9
        for day_offset in range(5)
        for second in (-QUARTER_HOUR, 0)
    }
    volumes |= {2 * DAY: 0, 4 * DAY - QUARTER_HOUR: 1, 4 * DAY: 0}
    archive = data.archive(
        *[
            p
            for second, num_posts in volumes.items()
            for p in crowd("a", num_posts, second)
        ],
        ingested=4,
    )
    assert rows(quality.find_archive_outages(archive, days=3))[:2] == [
        (at(2 * DAY), at(2 * DAY + QUARTER_HOUR), 0, 9),
        (at(4 * DAY - QUARTER_HOUR), at(4 * DAY + QUARTER_HOUR), 1, 18),
    ]


def test_missed_posts_match_only_after_normalization(data):
    raw_keywords = ["sale", " sale", "Big Sale", "unposted", "\U0001f389", None]
    subscriptions = data.table(
        "keyword_subscriptions", [(1, keyword) for keyword in raw_keywords * 2]
    )
    captions = [
        "sale SALE",
        "#Sale!",
        "big,  sale",
        "big salesman",
        "sale big",
        "@sale",
        None,
    ]
    archive = data.archive(*[post("1", text) for text in captions], post(None, "sale"))
    assert rows(keywords.missed_posts(archive, subscriptions)) == [
        (" sale", "sale", 4, 4),
        ("Big Sale", "big sale", 1, 1),
        ("sale", "sale", 4, 1),
        ("unposted", "unposted", 0, 0),
    ]


def test_phrase_trends_even_when_word_frequencies_are_unchanged(data):
    yesterday = crowd("red car", 30, 0) + crowd("big alert", 30, 0)
    today = (
        crowd("Red ALERT! red alert", 30, DAY)
        + crowd("car", 15, DAY)
        + crowd("", 15, DAY)
    )
    actual = rows(
        outliers.find_trending_phrases(
            data.archive(*yesterday, *today, post(text=None)), k=5
        )
    )
    assert [row[:5] for row in actual] == [
        (day(1), 1, "alert red", 30, 0),
        (day(1), 2, "red alert", 30, 0),
    ]


def test_outlier_is_secondary_when_most_of_its_posts_contain_stronger_outlier(data):
    archive = data.archive(
        *crowd("lead tag half", 3, 0),
        *crowd("lead", 9, 0),
        *crowd("half", 3, 0),
        post(text="tag"),
    )
    outliers_df = outliers.find_outliers(
        archive, newest(data, lead=(1.0, 0.0), tag=(1.0, 0.0), half=(1.0, 0.0))
    )
    assert rows(explanations.find_secondary_outliers(archive, outliers_df)) == [
        ("tag", at(0), 4, "lead", 3)
    ]


def test_outlier_is_lost_to_lateness_only_if_below_threshold_without_late_posts(data):
    posts = [
        post("1", "needs safe"),
        post("2", "safe"),
        post(None, "", HOUR),
        post("3", "needs safe few"),
    ]
    stats = newest(data, needs=(2.0, 0.0), safe=(2.0, 0.0), few=(2.0, 0.0))
    lost_outliers = tuning.find_outliers_lost_to_lateness(
        data.messages(*posts, post(None, "few")), stats
    )
    assert rows(lost_outliers) == [("needs", at(0), 2, 1, 2.0)]


def test_challenge_adoption_counts_new_authors_once_and_uses_day_over_day_retention(
    data,
):
    author_activity = [
        (0, "a"),
        (0, "a"),
        (0, "b"),
        (1, "a"),
        (1, "c"),
        (1, None),
        (3, "b"),
    ]
    archive = data.archive(
        *[
            post(second=day_offset * DAY, user=user, challenges=["x", "x"])
            for day_offset, user in author_activity
        ]
    )
    assert rows(leaderboards.compute_challenge_adoption(archive)) == [
        (day(0), "x", 2, 2, 2, None),
        (day(1), "x", 2, 1, 3, 0.5),
        (day(3), "x", 1, 0, 3, None),
    ]
