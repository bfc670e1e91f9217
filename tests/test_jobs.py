"""Tests for the lake tables written by batch jobs, with a focus on idempotency."""

import datetime as dt
import gzip
import json
from pathlib import Path

import pytest

from buzzgauge.jobs import boards, daily, merges, store
from buzzgauge.jobs.archive import (
    backfill,
    import_archive,
    quarantine_topic,
    repartition_by_event_date,
)
from buzzgauge.jobs.exports import summarize_export, load_export
from buzzgauge.jobs.rebuilds import (
    compact_counts,
    rebuild_leaderboard,
    rebuild_word_counts,
)
from buzzgauge.sources import tables
from buzzgauge.sources.database import Database
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.topics import FolderTopic
from tests.building import (
    DAY,
    at,
    challenge,
    make_count_payload,
    day,
    make_message,
    post,
)
from tests.comparing import collect_records, rows


def folders(lake, table) -> list[str]:
    return sorted(
        path.name for path in Path(lake.path(table)).iterdir() if path.is_dir()
    )


def list_parquet_files(lake, table, partition_dir: str) -> set[Path]:
    return set(Path(lake.path(table), partition_dir).rglob("*.parquet"))


@pytest.fixture
def two_days(data):
    """Return an archive with two ingest dates. The second includes a late-arriving post from the first."""
    records = [
        (0, post("1", "a b", likes=5)),
        (1, post("2", "a", DAY - 1)),
        (1, post("3", "a", DAY)),
        (1, None),
    ]
    return data.table(
        "post_archive", [(day(day_offset), value) for day_offset, value in records]
    )


def test_reloading_a_day_overwrites_only_its_partition(data, lake, two_days):
    daily.load_days(two_days, lake, [day(0)])
    first_day_files = {
        table: list_parquet_files(lake, table, f"ingest_date={day(0)}")
        for table in daily.LOADED_MEASURES
    }
    daily.load_days(data.archive(post("9", "outdated"), ingested=1), lake, [day(1)])
    daily.load_days(two_days, lake, [day(1)])

    assert {
        table: list_parquet_files(lake, table, f"ingest_date={day(0)}")
        for table in daily.LOADED_MEASURES
    } == first_day_files
    assert rows(lake.read(tables.POSTS), "id") == [(None,), ("1",), ("2",), ("3",)]
    assert rows(daily.read_count_history(lake)) == [
        (day(0), "a", 1),
        (day(0), "a", 1),
        (day(0), "b", 1),
        (day(1), "a", 1),
    ]


def test_load_defaults_to_yesterday(data, lake):
    days = [daily.yesterday() + dt.timedelta(days=offset) for offset in (-1, 0, 1)]
    daily.load_days(data.table("post_archive", [(date, post()) for date in days]), lake)
    assert folders(lake, tables.POSTS) == [f"ingest_date={days[1]}"]


def test_nightly_run_stops_on_failure_and_retry_does_not_double_count(
    data, lake, two_days, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    def run():
        daily.run_nightly(two_days, lake, [day(0), day(1)], data.series(a=[94]))

    for step in ("daily_engagement", "rolling_baselines"):
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(daily, step, fail)
            run()
        assert not lake.exists(tables.BASELINES)
    run()
    assert rows(lake.read(tables.BASELINES), "date", "words", "avg_mentions") == [
        (day(0), "a", 1.0),
        (day(0), "b", 1 / 96),
        (day(1), "a", 48.5 / 96),
    ]


def test_reload_matches_full_rebuild(spark, data, lake, tmp_path):
    first_day_records = [(day(0), post("1", "a b", likes=5))]
    late_posts = [post("2", "a", DAY - 1), post("3", "only", -3 * DAY)]
    daily.run_nightly(data.table("post_archive", first_day_records), lake, [day(0)])
    daily.run_nightly(
        data.archive(post("4", "a", DAY), *late_posts, ingested=1), lake, [day(1)]
    )

    reloads = {
        "without its late posts": [post("4", "a", DAY)],
        "without captions": [post("4", None, DAY)],
        "empty": [],
    }
    for name, posts in reloads.items():
        archive = data.table(
            "post_archive", first_day_records + [(day(1), value) for value in posts]
        )
        if name == "without its late posts":
            # A failure between the two tasks must not lose track of the event dates affected by the previous load.
            daily.load_days(archive, lake, [day(1)])
        daily.run_nightly(archive, lake, [day(1)])
        rebuilt_lake = Lake(spark, str(tmp_path / name))
        daily.run_nightly(archive, rebuilt_lake, [day(0), day(1)])
        for table in [*daily.LOADED_MEASURES, tables.BASELINES]:
            assert rows(lake.read(table)) == rows(rebuilt_lake.read(table)), (
                name,
                table.name,
            )


def test_incremental_nightly_run_needs_only_latest_historical_counts(data, lake):
    history = data.series(a=range(1, 11), rare=[5, 7])
    empty_history = data.series()
    runs = [
        (30, history, 30),
        (31, history, 31),
        (32, empty_history, 30),
        (33, history, 2),
    ]
    for ingest_day, historical_counts, event_day in runs:
        archive = data.archive(
            post("1", "a rare", event_day * DAY), ingested=ingest_day
        )
        daily.run_nightly(archive, lake, [day(ingest_day)], historical_counts)
        assert rows(lake.read(tables.BASELINES)) == rows(
            daily.rolling_baselines(daily.read_count_history(lake, history))
        )


def test_leaderboard_reload_overwrites_a_day_even_with_empty_input(data, lake):
    def load(ingest_day: int, *posts: dict) -> list[tuple]:
        boards.load_leaderboards(
            data.archive(*posts, ingested=ingest_day), lake, [day(ingest_day)]
        )
        return [
            row[1:]
            for row in rows(boards.read_leaderboards(lake))
            if row[0] == "author"
        ]

    load(1, post(likes=2**63 - 1), post(likes=9), post(second=None, user=None))
    assert load(0, post(likes=-10)) == [
        (None, None, 0, day(1)),
        (day(0), "u", 2**63 - 2, day(1)),
    ]
    assert load(1) == [(day(0), "u", -10, day(0))]


def test_database_baselines_stay_in_sync_after_updates_and_replays(
    spark, data, lake, two_days
):
    database = Database.embedded(spark)
    for archive, ingest_day in [
        (two_days, 0),
        (two_days, 1),
        (two_days, 0),
        (data.archive(ingested=1), 1),
    ]:
        store.sync_baselines(archive, lake, [day(ingest_day)], database=database)
        assert (
            rows(database.scan(spark, tables.BASELINES.name))
            == rows(lake.read(tables.BASELINES))
            != []
        )


def test_failure_during_partition_overwrite_causes_no_data_loss(data, lake):
    class FailingCommitLake(Lake):
        def _overwrite(self, table, df):
            df.drop("date").limit(0).write.mode("overwrite").parquet(
                f"{self.path(table)}/date={day(0)}"
            )
            raise OSError(
                "made-up crash, with the old folder gone and the new one not yet there"
            )

    def make_baseline(word: str, day_offset: int = 0):
        return data.table("word_stats", [(day(day_offset), word, 1.0, 0.0)])

    lake.upsert(
        tables.BASELINES,
        make_baseline("kept").union(make_baseline("other day", 1)),
        ["date", "words"],
    )
    with pytest.raises(OSError, match="made-up"):
        FailingCommitLake(lake.spark, lake.root).upsert(
            tables.BASELINES, make_baseline("new"), ["date", "words"]
        )
    assert rows(lake.read(tables.BASELINES), "words") == [
        ("kept",),
        ("new",),
        ("other day",),
    ]
    lake.upsert(tables.BASELINES, make_baseline("later"), ["date", "words"])
    assert rows(lake.read(tables.BASELINES), "words") == [
        ("kept",),
        ("later",),
        ("new",),
        ("other day",),
    ]


def test_refresh_preserves_baselines_before_start_date(data, lake):
    daily.refresh_baselines(data.series(a=[96, 96]), lake)
    daily.refresh_baselines(data.series(a=[192, 192]), lake, since=day(1))
    assert rows(lake.read(tables.BASELINES), "date", "avg_mentions") == [
        (day(0), 1.0),
        (day(1), 2.0),
    ]


def test_database_copy_is_idempotent_and_rejects_modified_partition(spark, data, lake):
    database = Database.embedded(spark)
    daily.run_nightly(
        data.archive(post("1", "a"), post("1", "a"), None), lake, [day(0)]
    )
    for _ in range(2):
        store.copy_to_database(lake, database, [day(0)])
    for table in [*daily.LOADED_MEASURES, tables.BASELINES]:
        assert rows(database.scan(spark, table.name)) == rows(lake.read(table)) != []

    daily.load_posts(data.archive(post("2", "b")), lake)
    with pytest.raises(RuntimeError, match="older version"):
        store.copy_to_database(lake, database, [day(0)])


def test_rebuild_is_idempotent_and_leaderboards_are_sorted(data, lake):
    likes = {"few": 1, "unknown": None, "many": 9}
    archive = data.archive(
        *[
            post("1", "a", None if n == 9 else 0, user=user, likes=n)
            for user, n in likes.items()
        ]
    )
    for _ in range(2):
        leaderboard = rebuild_leaderboard(archive, lake, "user_id")
        assert [row.user_id for row in leaderboard.collect()] == [
            "many",
            "few",
            "unknown",
        ]
        assert rows(rebuild_word_counts(archive, lake)) == [
            (None, "a", 1),
            (day(0), "a", 2),
        ]


def test_compaction_keeps_latest_offset_and_partitions_by_window_end(lake, inbox):
    inbox.send_rows(
        [
            make_message(5, make_count_payload(DAY, 2), "a", second=0),
            make_message(4, make_count_payload(DAY, 9), "a", second=60),
        ]
    )
    for _ in range(2):
        assert rows(
            compact_counts(inbox.topic, lake), "total_mentions", "versions"
        ) == [(2, 2)]
    assert folders(lake, tables.COMPACTED_COUNTS) == [f"date={day(1)}"]


def test_merging_archive_days_is_idempotent(data, lake, two_days):
    merges.merge_historical_counts(data.series(a=[10], c=[7]), lake)
    merges.merge_archive_days(two_days.filter(f"ingest_date = '{day(1)}'"), lake)
    for _ in range(2):
        merges.merge_archive_days(two_days, lake)
        assert rows(merges.read_merged_counts(lake)) == [
            (day(0), "a", 12, "updated"),
            (day(0), "b", 1, "inserted"),
            (day(0), "c", 7, "kept"),
            (day(1), "a", 1, "inserted"),
        ]


def test_repeated_baseline_upsert_leaves_values_unchanged(data, lake):
    stale_baselines = data.table(
        "word_stats",
        [(day(n), word, 9.0, 9.0) for n, word in [(-1, "a"), (0, "a"), (0, "b")]],
    )
    for expected_action in ("inserted", "updated"):
        merges.import_baselines(stale_baselines, lake)
        table = merges.upsert_baselines(data.series(a=[96, 96]), lake)
        assert rows(table, "date", "words", "avg_mentions", "merge_action") == [
            (day(-1), "a", 9.0, "kept"),
            (day(0), "a", 1.0, "updated"),
            (day(0), "b", 9.0, "kept"),
            (day(1), "a", 1.0, expected_action),
        ]


def test_backfill_appends_complete_missing_posts_without_duplicates(data, lake, inbox):
    archived_post = post("1", "a")
    updated_post = post(
        "1", "a", 60, likes=4, challenges=[challenge("c", "name", True)]
    )
    import_archive(data.archive(archived_post, archived_post), lake)
    files_before = list_parquet_files(lake, tables.ARCHIVE, "")
    inbox.send(
        post("1", "a", 0.9), updated_post, updated_post, post(None), "cut {", second=DAY
    )

    assert rows(backfill(inbox.topic, lake)) == [("1", at(60), 2, 0, 1, day(1))]
    assert rows(backfill(inbox.topic, lake)) == []
    assert rows(lake.read(tables.ARCHIVE), "value") == rows(
        data.archive(archived_post, archived_post, updated_post), "value"
    )
    assert files_before < list_parquet_files(lake, tables.ARCHIVE, "")


def test_repartition_by_event_date_drops_only_exact_duplicates(data, lake):
    challenge_lists = (["a", "b"], ["a", "b"], ["b", "a"])
    archive = data.archive(
        *[post(challenges=ids) for ids in challenge_lists], None, None, {}, ingested=1
    )
    for _ in range(2):
        assert rows(repartition_by_event_date(archive, lake)) == [
            (None, 3, 0, 2),
            (day(0), 3, 3, 2),
        ]


def test_quarantine_stores_raw_bytes_once_and_survives_topic_expiry(
    lake, inbox, tmp_path
):
    # Intentionally corrupted payloads.
    inbox.send(b"\xff", post(), b"\xff")
    for topic in (inbox.topic, inbox.topic, FolderTopic(str(tmp_path / "expired"))):
        quarantine_topic(topic, lake)
        quarantined = rows(
            lake.read(tables.TOPIC_QUARANTINE), "msg_offset", "value", "reason"
        )
        assert quarantined == [(0, b"\xff", "not_utf8"), (2, b"\xff", "not_utf8")]


def test_load_export_partitions_by_created_date_and_quarantines_invalid_lines(
    lake, tmp_path
):
    def make_line(post_id: str, create_time: str) -> str:
        return json.dumps({"itemInfos": {"id": post_id, "createTime": create_time}})

    # Synthetic lines, some intentionally truncated.
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    lines = [
        f"  {make_line('1', '1704067260')} ",
        " \t",
        make_line("2", "1704067260000"),
        '{"cut',
        "{'python': True}",
    ]
    (export_dir / "a b+c%.ndjson").write_text("\n".join(lines))
    (export_dir / "packed.gz").write_bytes(
        gzip.compress(make_line("3", "1704067260").encode())
    )
    for _ in range(2):
        load_export(str(export_dir), lake, "august")

    assert rows(
        summarize_export(lake).filter("is_valid"), "id", "file_name", "created_at"
    ) == [
        ("1", "a b+c%.ndjson", at(60)),
        ("2", "a b+c%.ndjson", None),
        ("3", "packed.gz", at(60)),
    ]
    assert (
        sorted(
            row["line"] for row in collect_records(lake.read(tables.EXPORT_QUARANTINE))
        )
        == lines[3:]
    )
    assert folders(lake, tables.EXPORTED_POSTS)[0] == f"created_date={day(0)}"

    (tmp_path / "corrected").write_text(make_line("4", "1"))
    for name in ("august", "a/b: c"):
        load_export(str(export_dir), lake, name)
        load_export(str(tmp_path / "corrected"), lake, name)
    assert rows(summarize_export(lake), "id") == [("4",), ("4",)]
