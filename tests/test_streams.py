"""Multi-batch streaming tests. Each `supervise_queries(start_...)` call restarts the query from its checkpoint."""

import json
import threading
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from buzzgauge.jobs.daily import refresh_baselines
from buzzgauge.operators.messages import decode_stats
from buzzgauge.plans import topics
from buzzgauge.sources import tables
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.topics import FolderTopic
from buzzgauge.streaming import (
    alerts,
    consumers,
    counts,
    keywords,
    leaderboard,
    post_state,
    publishers,
)
from buzzgauge.streaming.archive import start_archive
from buzzgauge.streaming.detection import (
    Detector,
    read_outliers,
    run_live,
    start_detection,
)
from buzzgauge.streaming.runtime import (
    BACKLOG_OPTIONS,
    StreamOptions,
    read_state,
    show_batch,
    start_query,
    supervise_queries,
)
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    START_EPOCH_SECONDS,
    FakeTopic,
    at,
    make_count_payload,
    day,
    make_message,
    post,
    make_stats_payload,
)
from tests.comparing import assert_results_equal, collect_records, rows, run_sql

QUARTER_HOUR = 15 * MINUTE
FAST_TRIGGER_OPTIONS = StreamOptions(interval="100 milliseconds")


class CrashingLake(Lake):
    """Lake that raises right after a write, leaving output from an uncommitted micro-batch."""

    def replace(self, *args, **kwargs):
        super().replace(*args, **kwargs)
        raise OSError("made-up crash")


def crash_and_restart(start_stream, lake: Lake) -> None:
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        supervise_queries(start_stream(CrashingLake(lake.spark, lake.root)))
    supervise_queries(start_stream(lake))


def wait_for_batch(lake: Lake, stream_name: str, batch_id: int) -> None:
    deadline = time.monotonic() + 180
    while not Path(
        lake.checkpoint_path(stream_name), "commits", str(batch_id)
    ).exists():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@pytest.fixture
def detector(data) -> Detector:
    """Return a detector with outlier thresholds of one mention for `a` and two for `b`."""
    stats = data.table(
        "word_stats", [(day(-1), "a", 1.0, 0.0), (day(-1), "b", 2.0, 0.0)]
    )
    return Detector(lambda: stats)


def test_archive_writes_each_message_exactly_once_despite_crash(lake, inbox):
    inbox.send(post("1"), post("1"), "{'cut off on purpose")
    crash_and_restart(
        lambda target: start_archive(inbox.topic, target, BACKLOG_OPTIONS), lake
    )
    inbox.send({}, second=DAY)
    supervise_queries(start_archive(inbox.topic, lake, BACKLOG_OPTIONS))

    archived = lake.read(tables.ARCHIVE).select("ingest_date", "value.itemInfos.id")
    assert rows(archived) == [(day(0), "1"), (day(0), "1"), (day(1), None)]
    assert rows(lake.read(tables.STREAM_QUARANTINE), "msg_offset", "reason") == [
        (2, "unparsable")
    ]


def test_word_counts_resume_from_checkpoint_and_read_only_new_messages(lake, inbox):
    no_watermark_options = replace(BACKLOG_OPTIONS, lateness=None)
    inbox.send(post("1", "a b"), post("2", "a", DAY))
    crash_and_restart(
        lambda target: counts.start_word_counts(
            inbox.topic, target, no_watermark_options
        ),
        lake,
    )
    inbox.send(post("3", "a"))
    query = counts.start_word_counts(inbox.topic, lake, no_watermark_options)
    supervise_queries(query)

    assert query.lastProgress.numInputRows == 1
    actual = rows(counts.read_counts(lake), "words", "window_start", "total_mentions")
    assert actual == [("a", at(0), 2), ("a", at(DAY), 1), ("b", at(0), 1)]


def test_closed_windows_are_evicted_and_late_mentions_are_reported(lake, inbox, caplog):
    query = counts.start_word_counts(inbox.topic, lake, FAST_TRIGGER_OPTIONS)
    for seconds in (
        [0],
        [2 * QUARTER_HOUR],
        [2 * QUARTER_HOUR],
        [1, 2, 3, QUARTER_HOUR],
    ):
        inbox.send(*[post("1", "a", second) for second in seconds])
        query.processAllAvailable()
    stop_event = threading.Event()
    stop_event.set()
    supervise_queries(
        query, stop=stop_event, on_progress=partial(counts.record_late_data, lake)
    )

    assert [
        n for _, n in rows(counts.read_counts(lake), "window_start", "total_mentions")
    ] == [1, 1, 2]
    report = rows(
        lake.read(tables.LATE_DATA),
        "batch_id",
        "mentions",
        "dropped_mentions",
        "open_windows",
    )
    assert report == [(0, 1, 0, 1), (1, 1, 0, 2), (2, 1, 0, 1), (3, 4, 3, 2)]
    assert "late updates in batch 3" in caplog.text


def test_max_lead_prevents_future_timestamp_from_advancing_watermark(lake, inbox):
    for batch in (
        [post("1", "a", 365 * DAY)],
        [post("2", "a", HOUR)],
        [post("3", "a", HOUR)],
    ):
        inbox.send(*batch)
        supervise_queries(
            counts.start_word_counts(
                inbox.topic, lake, replace(BACKLOG_OPTIONS, max_lead=HOUR)
            )
        )
    assert rows(counts.read_counts(lake), "window_start", "total_mentions") == [
        (at(HOUR), 2)
    ]


def test_redelivered_posts_are_deduplicated_and_ids_are_evicted_on_window_close(
    lake, inbox
):
    for batch in (
        [post("1", "a")],
        [post("1", "a b", 5), post("1", "a", HOUR)],
        [post("1", "a", HOUR)],
    ):
        inbox.send(*batch)
        crash_and_restart(
            lambda target: counts.start_unique_post_counts(
                inbox.topic, target, BACKLOG_OPTIONS
            ),
            lake,
        )

    assert rows(counts.read_unique_post_counts(lake)) == [
        ("a", at(0), 1),
        ("a", at(HOUR), 1),
        ("b", at(0), 1),
    ]
    assert rows(
        read_state(lake, tables.UNIQUE_POST_COUNTS.name).select("key.window.start")
    ) == [(at(HOUR),)]


def test_live_job_reloads_baselines_and_stops_on_request(spark, data, lake, inbox):
    stop_event = threading.Event()
    detector = Detector.of_lake(lake)
    job = threading.Thread(
        target=run_live,
        args=(inbox.topic, detector, lake, FAST_TRIGGER_OPTIONS),
        kwargs={"stop": stop_event},
    )
    job.start()
    try:
        for batch_id, history in enumerate([None, [96], [960]]):
            if history:
                refresh_baselines(data.series(a=history), lake)
            inbox.send(post(str(batch_id), "a", batch_id * QUARTER_HOUR))
            wait_for_batch(lake, tables.OUTLIERS.name, batch_id)
    finally:
        stop_event.set()
        job.join()

    actual = rows(read_outliers(lake), "ids", "avg_mentions", "outlier")
    assert actual == [(["0"], 0.0, 0), (["1"], 1.0, 1), (["2"], 10.0, 0)]
    assert lake.read(tables.ARCHIVE).count() == 3
    assert spark.streams.active == []


def test_graceful_shutdown_completes_in_flight_batch(spark, lake, inbox, capsys):
    stop_event = threading.Event()

    def slow_sink(batch_df, batch_id):
        stop_event.set()
        time.sleep(1)
        show_batch(batch_df, batch_id)

    inbox.send(post())
    supervise_queries(
        start_query(
            inbox.topic.stream(spark), slow_sink, lake, "slow", FAST_TRIGGER_OPTIONS
        ),
        stop=stop_event,
    )
    assert "Batch 0: 1 rows" in capsys.readouterr().out
    assert Path(lake.checkpoint_path("slow"), "commits", "0").exists()


def test_live_job_stops_all_queries_when_one_fails(spark, lake, inbox):
    def failing_stats_loader():
        raise OSError("made-up outage")

    inbox.send(post())
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_live(
            inbox.topic, Detector(failing_stats_loader), lake, FAST_TRIGGER_OPTIONS
        )
    assert spark.streams.active == []


def test_stream_starts_at_configured_offsets(spark, lake, inbox):
    inbox.send(post("old"))
    latest_offset_options = replace(
        BACKLOG_OPTIONS, start=inbox.topic.end_offsets(spark)
    )
    inbox.send(post("new"))
    supervise_queries(start_archive(inbox.topic, lake, latest_offset_options))
    assert rows(lake.read(tables.ARCHIVE).select("value.itemInfos.id")) == [("new",)]


def test_alert_cooldown_survives_restarts_without_duplicate_alerts(
    lake, inbox, detector
):
    def start_stream(target):
        return alerts.start_alerts(inbox.topic, detector, target, BACKLOG_OPTIONS)

    midnight = DAY
    inbox.send(
        *[
            post("1", "a", midnight + window_offset * QUARTER_HOUR)
            for window_offset in (-1, -1, 1)
        ]
    )
    crash_and_restart(start_stream, lake)
    assert rows(alerts.read_alerts(lake)) == [("a", at(midnight - QUARTER_HOUR), 2)]

    inbox.send(
        *[
            post("1", "a", midnight + window_offset * QUARTER_HOUR)
            for window_offset in (2, 3)
        ]
    )
    supervise_queries(start_stream(lake))
    alerts.flush_open_windows(detector, lake)
    inbox.send(post("1", "other", 2 * DAY))
    supervise_queries(start_stream(lake))
    assert rows(alerts.read_alerts(lake)) == [
        ("a", at(midnight - QUARTER_HOUR), 2),
        ("a", at(midnight + 3 * QUARTER_HOUR), 1),
    ]


def test_feed_zero_fills_once_without_resetting_existing_counts(
    data, lake, inbox, detector, no_broadcasts, capsys
):
    subscriptions = data.table(
        "keyword_subscriptions",
        [(1, "a"), (1, "a"), (2, "b"), (2, "silent"), (3, None)],
    )
    for batch in ([post("1", "a b")], [post("2", "b"), post(None, None, QUARTER_HOUR)]):
        inbox.send(*batch)
        supervise_queries(
            keywords.start_feed(
                inbox.topic,
                subscriptions,
                detector,
                lake,
                BACKLOG_OPTIONS,
                console=True,
            )
        )

    assert rows(
        keywords.read_feed(lake), "window_start", "keyword", "total_mentions", "outlier"
    ) == [
        (at(0), "a", 1, 1),
        (at(0), "b", 2, 1),
        (at(0), "silent", 0, 0),
        *[(at(QUARTER_HOUR), keyword, 0, 0) for keyword in ("a", "b", "silent")],
    ]
    assert "Batch 1: 4 rows" in capsys.readouterr().out


def test_out_of_order_mention_merges_two_bursts(data, lake, inbox):
    subscriptions = data.table("keyword_subscriptions", [(1, "a"), (2, "a")])
    expected = [
        [(0, 0, 1), (1800, 1800, 1), (2701, 2701, 1)],
        [(0, 1800, 3), (2701, 2701, 1)],
    ]
    for seconds, bursts in zip(([0, 1800, 2701], [900]), expected):
        inbox.send(*[post("1", "a", second) for second in seconds])
        supervise_queries(
            keywords.start_bursts(inbox.topic, subscriptions, lake, BACKLOG_OPTIONS)
        )
        assert rows(keywords.read_bursts(lake)) == [
            ("a", at(first), at(last), n) for first, last, n in bursts
        ]


def test_bursts_are_detected_when_subscriptions_are_too_large_to_broadcast(
    data, lake, inbox, no_broadcasts
):
    inbox.send(post("1", "a unwatched"), post("2", "a", 5), post(None, "a", 9))
    supervise_queries(
        keywords.start_bursts(
            inbox.topic,
            data.table("keyword_subscriptions", [(1, "a")] * 2),
            lake,
            BACKLOG_OPTIONS,
        )
    )
    assert rows(keywords.read_bursts(lake)) == [("a", at(0), at(5), 2)]


def test_leaderboard_updates_after_each_batch(lake, inbox):
    batches = [
        [
            post(likes=5, challenges=["x"]),
            post(likes=3, challenges=["y"]),
            post(second=-1, challenges=["z"]),
        ],
        [post(likes=4, challenges=["y"])],
        [post(likes=-3, challenges=["y"])],
    ]
    for batch, expected_leader in zip(batches, [("x", 1, 5), ("y", 2, 7), ("x", 1, 5)]):
        inbox.send(*batch)
        supervise_queries(
            leaderboard.start_leaderboard(inbox.topic, lake, BACKLOG_OPTIONS, k=1)
        )
        assert rows(leaderboard.read_leaderboard(lake)) == [
            (at(-HOUR), 1, "z", 1, 0),
            (at(0), 1, *expected_leader),
        ]


def test_post_state_upserts_are_order_independent_idempotent_and_incremental(
    data, lake, inbox
):
    post_state.load_post_state(
        data.archive(post("1", likes=5), post("old", second=-9 * DAY)), lake
    )
    initial_files = set(Path(lake.root).rglob("*.parquet"))
    newer = post("1", second=DAY, likes=None)
    older = post("1", second=-DAY, likes=99)
    for batch in ([newer, post("2", likes=1), post("2", likes=2)], [older]):
        inbox.send(*batch)
        crash_and_restart(
            lambda target: post_state.start_post_state(
                inbox.topic, target, BACKLOG_OPTIONS, compact_every=1
            ),
            lake,
        )

    assert rows(
        post_state.read_post_state(lake), "id", "first_seen", "last_seen", "digg_count"
    ) == [
        ("1", at(-DAY), at(DAY), None),
        ("2", at(0), at(0), 2),
        ("old", at(-9 * DAY), at(-9 * DAY), 0),
    ]
    assert all(path.exists() for path in initial_files)
    assert rows(lake.read(tables.POST_STATE), "batch_id", "id") == [
        (0, "1"),
        (0, "2"),
        (1, "1"),
    ]
    assert not [
        file
        for file in post_state.read_post_state(lake).inputFiles()
        if "batch_id=0" in file
    ]


def test_detector_keeps_only_counts_in_state_and_writes_ids_exactly_once(
    lake, inbox, detector
):
    def start_stream(target):
        return start_detection(inbox.topic, detector, target, BACKLOG_OPTIONS)

    inbox.send(post("2", "a"), post("2", "a"), post(None, "b"))
    crash_and_restart(start_stream, lake)
    for batch in (
        [post("1", "a"), post("3", "a", HOUR)],
        [post("4", "a", HOUR)],
        [post("too late", "a b")],
    ):
        inbox.send(*batch)
        supervise_queries(start_stream(lake))

    assert rows(
        read_outliers(lake), "words", "window_start", "ids", "total_mentions"
    ) == [
        ("a", at(0), ["1", "2", "2"], 3),
        ("a", at(HOUR), ["3", "4"], 2),
        ("b", at(0), [], 0),
    ]
    assert rows(lake.read(tables.OUTLIER_IDS), "batch_id", "id") == [
        (0, "2"),
        (0, "2"),
        (1, "1"),
        (1, "3"),
        (2, "4"),
    ]
    assert read_state(lake, tables.OUTLIERS.name).select("value.*").dtypes == [
        ("count", "bigint")
    ]


@pytest.mark.parametrize("route", ["spark", "no_broadcasts"])
def test_keyword_subscribed_mid_window_gets_full_count(
    request, data, lake, inbox, detector, route
):
    request.getfixturevalue(route)
    for subscribed_keywords, text in [("a", "a b c"), ("abc", "b")]:
        inbox.send(post("1", text))
        subscriptions = data.table(
            "keyword_subscriptions", [(1, keyword) for keyword in subscribed_keywords]
        )
        supervise_queries(
            keywords.start_feed(
                inbox.topic, subscriptions, detector, lake, BACKLOG_OPTIONS
            )
        )
    actual = rows(keywords.read_feed(lake), "keyword", "total_mentions", "outlier")
    assert actual == [("a", 1, 1), ("b", 2, 1), ("c", 1, 0)]


def test_stats_publisher_consumes_published_counts(spark, lake, inbox, tmp_path):
    count_topic = FolderTopic(str(tmp_path / "counts"))
    stats_topic = FolderTopic(str(tmp_path / "stats"))
    for batch in (
        [post("1", "a b"), post("2", "a", QUARTER_HOUR)],
        [post("3", "a"), post("4", "a")],
    ):
        inbox.send(*batch)
        supervise_queries(
            publishers.start_count_publisher(
                inbox.topic, count_topic, lake, BACKLOG_OPTIONS
            )
        )
        supervise_queries(
            publishers.start_stats_publisher(
                count_topic, stats_topic, lake, BACKLOG_OPTIONS
            )
        )

    published = rows(
        decode_stats(stats_topic.read(spark)),
        "word",
        "msg_offset",
        "avg_mentions",
        "std_mentions",
    )
    assert [(word, *stats) for word, _, *stats in published] == [
        ("a", 1.0, 0.0),
        ("a", 2.0, 2**0.5),
        ("b", 1.0, None),
    ]


def test_stats_publisher_ignores_stale_out_of_order_counts(
    spark, lake, inbox, tmp_path
):
    stats_topic = FolderTopic(str(tmp_path / "stats"))
    inbox.send_rows([make_message(5, make_count_payload(QUARTER_HOUR, 4), "a")])
    supervise_queries(
        publishers.start_stats_publisher(
            inbox.topic, stats_topic, lake, BACKLOG_OPTIONS
        )
    )
    inbox.send_rows(
        [
            make_message(4, make_count_payload(QUARTER_HOUR, 99), "a"),
            make_message(6, make_count_payload(DAY, 8), "a"),
        ]
    )
    crash_and_restart(
        lambda target: publishers.start_stats_publisher(
            inbox.topic, stats_topic, target, BACKLOG_OPTIONS
        ),
        lake,
    )

    published = rows(
        decode_stats(stats_topic.read(spark)), "latest_endtime", "avg_mentions"
    )
    assert published == [(at(QUARTER_HOUR), 4.0), (at(DAY), 6.0)]


def test_running_sums_stay_exact_when_batch_is_published_twice(
    spark, lake, inbox, tmp_path
):
    class CrashingTopic(FolderTopic):
        def publish(self, messages):
            super().publish(messages)
            raise OSError("made-up crash")

    path = str(tmp_path / "stats")
    inbox.send(
        make_count_payload(QUARTER_HOUR, 2**50), make_count_payload(DAY, 5), key="a"
    )
    inbox.send(
        *[make_count_payload(n * QUARTER_HOUR, 2**63 - 1) for n in range(3)],
        key="absurd",
    )
    supervise_queries(
        publishers.start_stats_publisher(
            inbox.topic, FolderTopic(path), lake, BACKLOG_OPTIONS
        )
    )
    inbox.send("cut off on purpose {", key="a")
    supervise_queries(
        publishers.start_stats_publisher(
            inbox.topic, FolderTopic(path), lake, BACKLOG_OPTIONS
        )
    )
    inbox.send(make_count_payload(QUARTER_HOUR, 3), key="a")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        supervise_queries(
            publishers.start_stats_publisher(
                inbox.topic, CrashingTopic(path), lake, BACKLOG_OPTIONS
            )
        )
    supervise_queries(
        publishers.start_stats_publisher(
            inbox.topic, FolderTopic(path), lake, BACKLOG_OPTIONS
        )
    )

    published = rows(
        decode_stats(FolderTopic(path).read(spark)),
        "word",
        "msg_offset",
        "avg_mentions",
        "std_mentions",
    )
    assert [row[2:] for row in published[1:]] == [
        (4.0, 2**0.5),
        (4.0, 2**0.5),
        (2.0**63, 0.0),
    ]


def test_stddev_is_exact_for_large_counts_and_batches_write_only_updated_words(
    spark, lake, inbox, tmp_path
):
    stats_topic = FolderTopic(str(tmp_path / "stats"))
    series = {
        "close": [2**32 - 1, 2**32, 2**32 + 1],
        "far": [0, 2**62 - 1, 2**63 - 2],
        "high": [2**63 - 3, 2**63 - 2, 2**63 - 1],
    }
    for word, word_counts in series.items():
        inbox.send(
            *[
                make_count_payload(n * QUARTER_HOUR, count)
                for n, count in enumerate(word_counts)
            ],
            key=word,
        )
        supervise_queries(
            publishers.start_stats_publisher(
                inbox.topic, stats_topic, lake, BACKLOG_OPTIONS, compact_every=2
            )
        )

    stddev_by_word = dict(
        rows(decode_stats(stats_topic.read(spark)), "word", "std_mentions")
    )
    assert stddev_by_word == {"close": 1, "far": 2**62, "high": 1}
    assert rows(lake.read(tables.WORD_SUMS), "batch_id", "words") == list(
        enumerate(series)
    )


def test_stats_join_keeps_backlog_rows_at_or_before_unix_epoch(lake, inbox, tmp_path):
    stats = FakeTopic(tmp_path / "stats")
    inbox.send(
        make_count_payload(-START_EPOCH_SECONDS, 1),
        make_count_payload(-START_EPOCH_SECONDS - DAY, 2),
        key="a",
    )
    stats.send(make_stats_payload(-START_EPOCH_SECONDS - DAY, 0.5), key="a")
    supervise_queries(
        consumers.start_stats_join(inbox.topic, stats.topic, lake, BACKLOG_OPTIONS)
    )
    assert rows(
        consumers.read_counts_with_stats(lake), "total_mentions", "avg_mentions"
    ) == [(1, None), (2, 0.5)]


def test_published_stats_match_reference_sql(spark, odd_dir):
    published = topics.stats_topic_publish(spark, odd_dir)
    assert_results_equal(
        published.drop("msg_value"), run_sql(topics.PUBLISHED_STATS_SQL, odd_dir)
    )
    for row in collect_records(published):
        non_null_stats = {
            name: row[name]
            for name in ("avg_mentions", "std_mentions")
            if row[name] is not None
        }
        assert json.loads(row["msg_value"]) == {
            "latest_endtime": f"{row['latest_endtime']:%FT%T.%f}Z",
            **non_null_stats,
        }


def test_stats_join_buffers_unmatched_counts_until_watermark_passes(
    lake, inbox, tmp_path
):
    stats = FakeTopic(tmp_path / "stats")

    def read_joined(**read_options) -> list[tuple]:
        return rows(
            consumers.read_counts_with_stats(lake, **read_options).filter(
                "word != 'clock'"
            ),
            "word",
            "avg_mentions",
        )

    inbox.send_rows(
        [
            make_message(0, make_count_payload(HOUR, 1), "a"),
            make_message(1, make_count_payload(HOUR, 1), "lonely"),
        ]
    )
    stats.send(make_stats_payload(HOUR - 30 * MINUTE - 1, 0.5), key="a")
    supervise_queries(
        consumers.start_stats_join(inbox.topic, stats.topic, lake, BACKLOG_OPTIONS)
    )
    assert (read_joined(include_waiting=False), read_joined()) == (
        [],
        [("a", None), ("lonely", None)],
    )

    stats.send(
        make_stats_payload(HOUR - 30 * MINUTE, 1.0),
        make_stats_payload(HOUR, 2.0),
        make_stats_payload(HOUR + 1, 3.0),
        key="a",
    )
    inbox.send(make_count_payload(DAY, 1), key="clock")
    stats.send(make_stats_payload(DAY, 0.0), key="clock")
    supervise_queries(
        consumers.start_stats_join(inbox.topic, stats.topic, lake, BACKLOG_OPTIONS)
    )
    assert (
        read_joined(include_waiting=False)
        == read_joined()
        == [("a", 1.0), ("a", 2.0), ("lonely", None)]
    )
    right_state = read_state(
        lake, tables.COUNTS_WITH_STATS.name, joinSide="right"
    ).select("value.stats_word")
    assert set(rows(right_state)) == {("clock",)}


def test_duplicate_counts_are_salted_across_partitions_and_still_match_later_stats(
    lake, inbox, tmp_path
):
    stats = FakeTopic(tmp_path / "stats")
    inbox.send(*[make_count_payload(HOUR, 1)] * 400, key="flood")
    stats.send(make_stats_payload(HOUR, 1.0), key="flood")
    supervise_queries(
        consumers.start_stats_join(inbox.topic, stats.topic, lake, BACKLOG_OPTIONS)
    )
    state_partition_sizes = (
        read_state(lake, tables.COUNTS_WITH_STATS.name, joinSide="left")
        .groupBy("partition_id")
        .count()
    )
    assert max(size for _, size in rows(state_partition_sizes)) <= 200

    # Salting must stay the same even once the hot key is only a small fraction of the topic.
    inbox.send(*["{}"] * 4000, key="other")
    stats.send(make_stats_payload(HOUR, 2.0), key="flood")
    supervise_queries(
        consumers.start_stats_join(inbox.topic, stats.topic, lake, BACKLOG_OPTIONS)
    )
    assert rows(
        consumers.read_counts_with_stats(lake).groupBy("avg_mentions").count()
    ) == [(1.0, 400), (2.0, 400)]
