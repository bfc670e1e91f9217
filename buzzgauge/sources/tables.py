"""Table definitions for the data lake.

Tables with a `batch_id` column are written by streams. When a stream updates rows, all versions are
retained and the one with the highest `batch_id` is current. The `read_*` function in that stream's module
returns the current versions.
"""

from buzzgauge.schemas import POST
from buzzgauge.sources.lake import Table

_POST_DDL = f"value {POST.simpleString()}"
_MESSAGE_POSITION_DDL = "msg_partition int, msg_offset bigint"
_QUARANTINE_DDL = f"ingest_date date, {_MESSAGE_POSITION_DDL}, msg_time timestamp, value binary, reason string"
_WORD_COUNT_DDL = "date date, words string, total_mentions bigint"
_WORD_WINDOW_DDL = "words string, window_start timestamp, window_end timestamp"
_BASELINE_DDL = "avg_mentions double, std_mentions double"
_OUTLIER_DDL = f"{_WORD_WINDOW_DDL}, total_mentions bigint, stats_date date, {_BASELINE_DDL}, outlier int"


def _define_date_table(name: str, columns: str) -> Table:
    return Table(name, columns, ("date",))


def _define_journaled_table(name: str, columns: str) -> Table:
    return Table(name, columns, ("date",), journaled=True)


def _define_batch_table(name: str, columns: str) -> Table:
    return Table(name, f"{columns}, batch_id bigint", ("batch_id",))


def _define_ingest_date_table(name: str, columns: str) -> Table:
    return Table(name, f"{columns}, ingest_date date", ("ingest_date",))


def _define_streaming_table(name: str, columns: str) -> Table:
    return Table(name, f"{columns}, date date, batch_id bigint", ("date", "batch_id"))


# Full post records, and quarantine tables for input that couldn't be decoded.
ARCHIVE = Table(
    "archive",
    f"ingest_date date, {_POST_DDL}, batch_id bigint",
    ("ingest_date", "batch_id"),
    bulky=True,
)
ARCHIVE_BY_EVENT_DATE = _define_date_table(
    "archive_by_event_date", f"date date, {_POST_DDL}"
)
STREAM_QUARANTINE = Table(
    "stream_quarantine",
    f"{_QUARANTINE_DDL}, batch_id bigint",
    ("ingest_date", "batch_id"),
)
TOPIC_QUARANTINE = Table("topic_quarantine", _QUARANTINE_DDL, ("ingest_date",))
EXPORTED_POSTS = Table(
    "exported_posts",
    f"file_name string, {_POST_DDL}, created_date date, export string",
    ("created_date", "export"),
)
EXPORT_QUARANTINE = Table(
    "export_quarantine", "file_name string, line string, export string", ("export",)
)

# Daily load output. Each ingest date adds its own partial totals, so a late post adds a row for an earlier event date.
POSTS = _define_ingest_date_table(
    "posts",
    "unique_id string, user_id string, challenge_id string, challenge_name string, is_commerce boolean, "
    "comment_count bigint, digg_count bigint, id string, is_activity_item boolean, share_count bigint, text string, "
    "musician_name string, music_id string, music_name string, time_stamp double, engagement_count bigint, date date",
)
LOADED_WORD_COUNTS = _define_ingest_date_table("wordcount", _WORD_COUNT_DDL)
LOADED_CHALLENGES = _define_ingest_date_table(
    "challenge", "date date, challenge_name string, total_engagement bigint"
)
LEADERBOARD_SHARES = _define_ingest_date_table(
    "board_shares", "board string, date date, entry string, engagement decimal(38,0)"
)
BASELINE_CHANGES = _define_ingest_date_table(
    "baseline_changes", f"date date, words string, {_BASELINE_DDL}, sync_action string"
)

# Nightly job state: the dates whose counts have changed since the baselines were computed, and each word's
# last counts before a recent cutoff date.
STALE_DATES = Table("stale_dates", "date date", ())
COUNT_TAILS = Table("count_tails", _WORD_COUNT_DDL, ())

# One row per date and key.
DAILY_WORD_COUNTS = _define_date_table("daily_word_counts", _WORD_COUNT_DDL)
MERGED_WORD_COUNTS = _define_journaled_table(
    "merged_word_counts", f"{_WORD_COUNT_DDL}, shares map<string,bigint>"
)
BASELINES = _define_journaled_table(
    "baselines", f"date date, words string, {_BASELINE_DDL}"
)
CHALLENGE_AUTHOR_SKETCHES = _define_date_table(
    "challenge_author_sketches", "date date, challenge_id string, authors binary"
)
LEADERBOARD_KEYS = {
    "challenge": "challenge_name",
    "author": "user_id",
    "music": "music_id",
    "musician": "musician_name",
}
LEADERBOARDS = {
    key: _define_date_table(
        f"{board}_leaderboard",
        f"date date, {key} string, total_engagement bigint, last_ingest_date date",
    )
    for board, key in LEADERBOARD_KEYS.items()
}
COMPACTED_OUTLIERS = Table(
    "compacted_outliers",
    f"{_OUTLIER_DDL}, ids array<string>, date date, batches int",
    ("date", "batches"),
)
COMPACTED_COUNTS = _define_date_table(
    "compacted_counts",
    "word string, window_end timestamp, window_start timestamp, ids array<string>, total_mentions bigint, "
    "versions bigint, date date",
)

# Streaming output, written per micro-batch.
OUTLIERS = _define_streaming_table("outliers", _OUTLIER_DDL)
# Here `words` holds a post's words as a space-separated string; `read_outliers` lists the IDs per word.
OUTLIER_IDS = _define_streaming_table(
    "outlier_ids", "words string, window_start timestamp, id string"
)
FEED_COUNTS = _define_streaming_table(
    "feed_counts", "words string, window_start timestamp, total_mentions bigint"
)
WINDOW_COUNTS = _define_streaming_table(
    "window_counts", f"{_WORD_WINDOW_DDL}, total_mentions bigint"
)
SLIDING_COUNTS = _define_streaming_table(
    "sliding_counts", f"{_WORD_WINDOW_DDL}, total_mentions bigint"
)
UNIQUE_POST_COUNTS = _define_streaming_table(
    "unique_post_counts", f"{_WORD_WINDOW_DDL}, new_posts bigint"
)
ALERTS = _define_streaming_table(
    "alerts", "words string, window_start timestamp, total_mentions bigint"
)
SUBSCRIBER_FEED = _define_streaming_table(
    "subscriber_feed",
    "subscriber_id bigint, keyword string, window_start timestamp, total_mentions bigint, outlier int",
)
KEYWORD_SPANS = _define_streaming_table(
    "keyword_spans",
    "keyword string, first_mention timestamp, last_mention timestamp, total_mentions bigint",
)
HOURLY_CHALLENGE_TOTALS = _define_streaming_table(
    "hourly_challenge_totals",
    "hour_start timestamp, challenge_id string, posts bigint, total_engagement bigint",
)
DECODED_COUNTS = _define_streaming_table(
    "decoded_counts",
    f"{_MESSAGE_POSITION_DDL}, word string, window_start timestamp, window_end timestamp, ids array<string>, "
    "total_mentions bigint, end_year int, end_month int",
)
DECODED_STATS = _define_streaming_table(
    "decoded_stats",
    f"{_MESSAGE_POSITION_DDL}, word string, latest_endtime timestamp, {_BASELINE_DDL}",
)
COUNTS_WITH_STATS = _define_streaming_table(
    "counts_with_stats",
    "count_partition int, count_offset bigint, stats_partition int, stats_offset bigint, word string, "
    f"window_end timestamp, total_mentions bigint, latest_endtime timestamp, {_BASELINE_DDL}",
)
COUNT_VERSIONS = _define_streaming_table(
    "count_versions",
    f"word string, window_end timestamp, total_mentions bigint, {_MESSAGE_POSITION_DDL}",
)
LATE_DATA = Table(
    "late_data",
    "batch_id bigint, watermark timestamp, mentions bigint, dropped_mentions bigint, open_windows bigint",
    ("batch_id",),
)

# Per-batch changes written through a `ChangeLog`.
POST_STATE = _define_batch_table(
    "post_state",
    "id string, first_seen timestamp, last_seen timestamp, digg_count bigint, comment_count bigint, "
    "share_count bigint, user_id string",
)
WORD_SUMS = _define_batch_table(
    "word_sums",
    "words string, latest_endtime timestamp, windows bigint, high decimal(38,0), low decimal(38,0), "
    "high_high decimal(38,0), high_low decimal(38,0), low_low decimal(38,0)",
)

# Updated in place by a stream.
HOURLY_LEADERBOARD = _define_journaled_table(
    "hourly_leaderboard",
    "hour_start timestamp, position int, challenge_id string, posts bigint, total_engagement bigint, date date",
)

# Written once, when the join of counts and statistics first starts.
JOIN_SALT_COUNTS = Table("join_spread", "word string, tasks int", ())
