"""End-to-end CLI tests, from argument parsing to output tables."""

import pyarrow.parquet as pq
import pytest

from buzzgauge.cli import Arguments, build_parser, main
from buzzgauge.session import session_settings
from buzzgauge.sources import tables
from buzzgauge.sources.database import SETTINGS_PREFIX, Database
from buzzgauge.sources.topics import KafkaTopic
from buzzgauge.streaming.detection import read_outliers
from buzzgauge.streaming.post_state import read_post_state
from buzzgauge.streaming.runtime import LIVE_OPTIONS, StreamOptions
from tests.building import (
    DAY,
    HOUR,
    FakeTopic,
    make_count_payload,
    day,
    post,
    make_stats_payload,
)
from tests.comparing import rows


def parse_args(*argv: str) -> Arguments:
    return build_parser().parse_args(argv, Arguments())


def test_daily_archive_provides_next_day_baseline(spark, lake, inbox):
    live_args = [
        "live",
        "--lake",
        lake.root,
        "--posts",
        inbox.topic.path,
        "--once",
        "--no-ids",
    ]
    inbox.send(*[post(str(n), "sale") for n in range(96)])
    main(live_args)
    main(["nightly", "--lake", lake.root, "--days", str(day(0))])
    inbox.send(post("next", "sale", DAY), second=DAY)
    main(live_args)

    assert rows(
        read_outliers(lake),
        "total_mentions",
        "ids",
        "stats_date",
        "avg_mentions",
        "outlier",
    ) == [
        (1, None, day(0), 1.0, 1),
        (96, None, None, 0.0, 0),
    ]

    inbox.send(post("last", "sale", DAY), second=DAY)
    main(live_args)
    main(["compact-outliers", "--lake", lake.root, "--days", str(day(1))])
    assert rows(lake.read(tables.COMPACTED_OUTLIERS), "date", "total_mentions") == [
        (day(1), 2)
    ]
    assert all(
        tables.COMPACTED_OUTLIERS.name in file
        for file in read_outliers(lake, [day(1)]).inputFiles()
    )
    assert rows(read_outliers(lake), "total_mentions") == [(2,), (96,)]

    inbox.send(post("after all", "sale", DAY), second=DAY)
    main(live_args)
    assert rows(read_outliers(lake), "total_mentions") == [(3,), (96,)]


def test_post_state_is_bootstrapped_from_archive(data, lake):
    main(
        [
            "load-post-state",
            "--lake",
            lake.root,
            "--archive",
            data.archive(post("1"), post("2")).inputFiles()[0],
        ]
    )
    assert read_post_state(lake).count() == 2


def test_files_per_batch_splits_backlog_into_micro_batches(spark, lake, inbox):
    for post_id in range(2):
        inbox.send(post(str(post_id)))
    main(
        [
            "archive",
            "--lake",
            lake.root,
            "--posts",
            inbox.topic.path,
            "--once",
            "--files-per-batch",
            "1",
        ]
    )
    assert rows(lake.read(tables.ARCHIVE), "batch_id") == [(0,), (1,)]


def test_query_accepts_only_known_parameters(spark, data, tmp_path):
    lookup_args = [
        "query",
        "keyword_lookup",
        "--data",
        data.folder(post_archive=[(day(0), post("1", "a=b"))]),
    ]
    main([*lookup_args, "--output", str(tmp_path / "found"), "--set", "keyword=a=b"])
    assert rows(pq.read_table(tmp_path / "found"), "words", "total_mentions") == [
        ("a=b", 1)
    ]
    with pytest.raises(SystemExit, match="keyword_lookup has: keyword"):
        main([*lookup_args, "--set", "word=a"])


def test_baselines_can_be_computed_from_database_table(spark, data, lake):
    database = Database.embedded(spark)
    database.append(data.series(a=[96, 96]), "wordcount")
    with session_settings(spark, {f"{SETTINGS_PREFIX}url": database.url}):
        main(["baselines", "--lake", lake.root, "--counts-table", "wordcount"])
    assert rows(lake.read(tables.BASELINES)) == [
        (day(0), "a", 1.0, 0.0),
        (day(1), "a", 1.0, 0.0),
    ]


def test_counts_are_printed(spark, lake, inbox, capsys):
    inbox.send(post("1", "sale now"))
    main(["print-counts", "--lake", lake.root, "--posts", inbox.topic.path, "--once"])
    assert "Batch 0: 2 rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "size"),
    [
        ("load --archive ARCHIVE --days 2024-01-01", tables.LOADED_WORD_COUNTS, 2),
        ("leaderboards --archive ARCHIVE", tables.LEADERBOARDS["musician_name"], 1),
        (
            "merge-counts --archive ARCHIVE --days 2024-01-01",
            tables.MERGED_WORD_COUNTS,
            2,
        ),
        ("refile --archive ARCHIVE", tables.ARCHIVE_BY_EVENT_DATE, 2),
        (
            "load --archive ARCHIVE --days 2024-01-02",
            tables.LEADERBOARDS["music_id"],
            1,
        ),
        ("post-state --posts POSTS --once", tables.POST_STATE, 1),
        ("backfill --posts POSTS", tables.ARCHIVE, 1),
        ("quarantine --posts POSTS", tables.TOPIC_QUARANTINE, 1),
        ("counts --posts POSTS --once", tables.LATE_DATA, 1),
        ("sliding-counts --posts POSTS --once", tables.SLIDING_COUNTS, 8),
        (
            "feed --posts POSTS --subscriptions SUBSCRIPTIONS --once",
            tables.SUBSCRIBER_FEED,
            1,
        ),
        ("compact-counts --counts COUNTS", tables.COMPACTED_COUNTS, 1),
        ("store-counts --counts COUNTS --once", tables.DECODED_COUNTS, 2),
        ("store-stats --stats STATS --once", tables.DECODED_STATS, 1),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_populates_output_table(data, lake, tmp_path, command, table, size):
    messages = {
        "POSTS": [post("1", "sale now"), "cut off on purpose {"],
        "COUNTS": [make_count_payload(HOUR, 1), make_count_payload(HOUR, 2)],
        "STATS": [make_stats_payload(HOUR, 1.0)],
    }
    for name, values in messages.items():
        FakeTopic(tmp_path / name).send(*values, key="sale")
    archive = data.table(
        "post_archive", [(day(0), post("1", "sale now")), (day(1), post("2", "later"))]
    )
    paths = {name: str(tmp_path / name) for name in messages} | {
        "ARCHIVE": archive.inputFiles()[0],
        "SUBSCRIPTIONS": data.table(
            "keyword_subscriptions", [(1, "sale")]
        ).inputFiles()[0],
    }

    main([*[paths.get(arg, arg) for arg in command.split()], "--lake", lake.root])
    assert lake.read(table).count() == size


def test_parses_stream_options_and_kafka_urls(spark):
    default_args = parse_args(
        "archive",
        "--lake",
        "x",
        "--posts",
        "kafka://a.example:9092,b.example:9092/posts",
    )
    custom_args = parse_args(
        "archive",
        "--lake",
        "x",
        "--posts",
        "y",
        "--start",
        "0:5,2:9",
        "--once",
        "--lateness",
        "none",
    )
    assert (default_args.options(), custom_args.options()) == (
        LIVE_OPTIONS,
        StreamOptions({0: 5, 2: 9}, None, None),
    )

    default_args.spark = spark
    with session_settings(spark, {"spark.buzzgauge.kafka.maxOffsetsPerTrigger": "9"}):
        assert default_args.topic() == KafkaTopic(
            "a.example:9092,b.example:9092", "posts", {"maxOffsetsPerTrigger": "9"}
        )


def test_queries_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    main(["queries"])
    assert "baseline_drift: Each word's oldest" in capsys.readouterr().out
    main(
        [
            "query",
            "baseline_drift",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "drift"),
        ]
    )
    assert pq.read_table(tmp_path / "drift").num_rows > 0
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", sample_dir])
