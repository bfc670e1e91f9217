"""Command-line interface: `python -m buzzgauge COMMAND`, or `spark-submit buzzgauge/__main__.py COMMAND`."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
import signal
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from buzzgauge import plans
from buzzgauge.functions.measures import DEFAULT_RULE, OutlierRule
from buzzgauge.jobs import archive, boards, daily, exports, merges, rebuilds, store
from buzzgauge.session import build_session, get_settings_by_prefix
from buzzgauge.sources.database import Database
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import ARCHIVE, LEADERBOARDS
from buzzgauge.sources.topics import FolderTopic, KafkaTopic, StartingOffsets, Topic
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
from buzzgauge.streaming.detection import Detector, compact_outliers, run_live
from buzzgauge.streaming.runtime import (
    LIVE_OPTIONS,
    StreamOptions,
    read_post_stream,
    start_console,
    supervise_queries,
)

KAFKA_SETTINGS_PREFIX = "spark.buzzgauge.kafka."
# The database provides no change notifications, so baselines are reloaded at this interval.
DATABASE_REFRESH_SECONDS = 15 * 60


def _start_position(text: str) -> StartingOffsets:
    if text in ("earliest", "latest"):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in (pair.split(":") for pair in text.split(","))
    }


_TOPIC_KWARGS = {"required": True, "metavar": "TOPIC"}
_OPTIONS = {
    "--posts": {
        **_TOPIC_KWARGS,
        "help": "the post topic: kafka://HOST:PORT/NAME or a folder",
    },
    "--counts": {**_TOPIC_KWARGS, "help": "the count topic"},
    "--stats": {**_TOPIC_KWARGS, "help": "the statistics topic"},
    "--start": {
        "type": _start_position,
        "default": LIVE_OPTIONS.start,
        "help": "earliest, latest or PARTITION:OFFSET,...",
    },
    "--interval": {
        "default": LIVE_OPTIONS.interval,
        "help": "time between batches (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "work off the backlog and stop"},
    "--lateness": {
        "default": LIVE_OPTIONS.lateness,
        "help": "how late a row may come, or 'none' (default: %(default)s)",
    },
    "--max-lead": {
        "type": int,
        "metavar": "SECONDS",
        "help": "don't count posts stamped this far ahead of arrival",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files of a folder topic in one batch (default: all)",
    },
    "--baseline": {
        "choices": ["newest", "oldest"],
        "default": "newest",
        "help": "which stored baseline judges a word",
    },
    "--baseline-table": {
        "help": "read baselines from this table of the configured database, not from the lake"
    },
    "--factor": {
        "type": float,
        "default": DEFAULT_RULE.factor,
        "help": "deviations above the mean that stand out",
    },
    "--min-avg": {
        "type": float,
        "default": DEFAULT_RULE.min_avg,
        "help": "the least mean that is judged",
    },
    "--no-ids": {
        "action": "store_true",
        "help": "keep only counts, not the post ids behind them",
    },
    "--subscriptions": {
        "required": True,
        "help": "Parquet table of subscriber_id and keyword",
    },
    "--console": {"action": "store_true", "help": "also print each batch"},
    "--archive": {"help": "Parquet table to read in place of the lake's archive"},
    "--days": {
        "type": dt.date.fromisoformat,
        "nargs": "+",
        "help": "days as YYYY-MM-DD (default: yesterday)",
    },
    "--earlier-counts": {
        "help": "Parquet table of daily word counts from before the archive"
    },
    "--counts-table": {
        "help": "read the daily counts from this table of the configured database, not from the lake"
    },
    "--since": {
        "type": dt.date.fromisoformat,
        "help": "leave the baselines before this date as they are",
    },
    "--folder": {
        "required": True,
        "help": "folder of text files with one JSON post per line",
    },
    "--export": {"required": True, "help": "a name for this delivery"},
}
_STREAM_OPTIONS = (
    "--start",
    "--interval",
    "--once",
    "--lateness",
    "--max-lead",
    "--files-per-batch",
)
_DETECTOR_OPTIONS = ("--baseline", "--baseline-table", "--factor", "--min-avg")


class Arguments(argparse.Namespace):
    """Parsed CLI arguments, with helpers that build the objects they configure."""

    spark: SparkSession
    lake: Lake
    files_per_batch: int | None = None

    def topic(self, arg_name: str = "posts") -> Topic:
        """Build a folder or Kafka topic. Kafka connector options come from the `spark.buzzgauge.kafka.` settings."""
        url = urlsplit(getattr(self, arg_name))
        if url.scheme != "kafka":
            return FolderTopic(getattr(self, arg_name), self.files_per_batch)
        return KafkaTopic(
            url.netloc,
            url.path.lstrip("/"),
            get_settings_by_prefix(self.spark, KAFKA_SETTINGS_PREFIX),
        )

    def options(self) -> StreamOptions:
        lateness = None if self.lateness == "none" else self.lateness
        return StreamOptions(
            self.start, None if self.once else self.interval, lateness, self.max_lead
        )

    def detector(self) -> Detector:
        rule = OutlierRule(self.factor, self.min_avg)
        if not self.baseline_table:
            return Detector.of_lake(self.lake, self.baseline, rule)
        read_stats = partial(
            self.database().scan_by, self.spark, self.baseline_table, "date"
        )
        return Detector(
            read_stats,
            self.baseline,
            rule,
            lambda: time.time() // DATABASE_REFRESH_SECONDS,
        )

    def database(self) -> Database:
        database = Database.configured(self.spark)
        if database is None:
            raise SystemExit(
                "Name the database in the Spark setting spark.buzzgauge.jdbc.url."
            )
        return database

    def table(self, arg_name: str) -> DataFrame | None:
        path = getattr(self, arg_name)
        return self.spark.read.parquet(path) if path else None

    def archived(self) -> DataFrame:
        """Read the archive, filtered by ingest date for commands that accept `--days`."""
        days = daily.days_or_yesterday(self.days) if "days" in self else None
        if not self.archive:
            return self.lake.read(ARCHIVE, days)
        archive_df = self.table("archive")
        return (
            archive_df
            if days is None
            else archive_df.filter(archive_df.ingest_date.isin(days))
        )


Command = Callable[[Arguments], StreamingQuery | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a command. If it returns a streaming query, `main` supervises it until it ends or a signal stops it."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("live", "--posts", *_STREAM_OPTIONS, *_DETECTOR_OPTIONS, "--no-ids")
def _live(args: Arguments) -> None:
    """Archive the post stream and flag words far above their baseline."""
    with _stop_on_signal() as stop_event:
        run_live(
            args.topic(),
            args.detector(),
            args.lake,
            args.options(),
            not args.no_ids,
            stop_event,
        )


@_register_command("nightly", "--days", "--archive", "--earlier-counts")
def _nightly(args: Arguments) -> None:
    """Load archive partitions into the daily tables and leaderboards, then refresh and sync the baselines."""
    boards.load_leaderboards(args.archived(), args.lake, args.days)
    if database := Database.configured(args.spark):
        store.sync_baselines(
            args.archived(),
            args.lake,
            args.days,
            args.table("earlier_counts"),
            database,
        )
    else:
        daily.run_nightly(
            args.archived(), args.lake, args.days, args.table("earlier_counts")
        )


@_register_command("load", "--days", "--archive")
def _load(args: Arguments) -> None:
    """Load archive partitions into the flattened post, word count and challenge tables and the four leaderboards."""
    daily.load_days(args.archived(), args.lake, args.days)
    boards.load_leaderboards(args.archived(), args.lake, args.days)


@_register_command("baselines", "--earlier-counts", "--counts-table", "--since")
def _baselines(args: Arguments) -> None:
    """Rebuild the baselines from the stored word counts."""
    if args.counts_table:
        history_df = args.database().scan_by(args.spark, args.counts_table, "date")
    else:
        history_df = daily.read_count_history(args.lake, args.table("earlier_counts"))
    daily.refresh_baselines(history_df, args.lake, args.since)


@_register_command("leaderboards", "--archive")
def _leaderboards(args: Arguments) -> None:
    """Rebuild the daily challenge, author, sound and musician leaderboards from the full archive."""
    for key in LEADERBOARDS:
        rebuilds.rebuild_leaderboard(args.archived(), args.lake, key)


@_register_command("merge-counts", "--days", "--archive", "--earlier-counts")
def _merge_counts(args: Arguments) -> None:
    """Merge archive partitions into the word count table keyed by date and word."""
    if args.earlier_counts:
        merges.merge_historical_counts(args.table("earlier_counts"), args.lake)
    merges.merge_archive_days(args.archived(), args.lake)


@_register_command("compact-outliers", "--days")
def _compact_outliers(args: Arguments) -> None:
    """Copy the latest version of each evaluated window from completed days to a compacted table."""
    compact_outliers(args.lake, daily.days_or_yesterday(args.days))


@_register_command("compact-counts", "--counts")
def _compact_counts(args: Arguments) -> None:
    """Write the latest record for each word and window in the count topic."""
    rebuilds.compact_counts(args.topic("counts"), args.lake)


@_register_command("refile", "--archive")
def _refile(args: Arguments) -> None:
    """Write a copy of the archive partitioned by event date, dropping exact duplicates."""
    archive.repartition_by_event_date(args.archived(), args.lake)


@_register_command("quarantine", "--posts")
def _quarantine(args: Arguments) -> None:
    """Quarantine every undecodable message in the post topic, with its rejection reason."""
    archive.quarantine_topic(args.topic(), args.lake)


@_register_command("to-database", "--days")
def _to_database(args: Arguments) -> None:
    """Copy loaded days and their baselines to the configured database."""
    store.copy_to_database(args.lake, args.database(), args.days)


@_register_command("backfill", "--posts")
def _backfill(args: Arguments) -> None:
    """Backfill the archive with missing posts that the topic still retains."""
    print(f"Added {archive.backfill(args.topic(), args.lake).count()} posts.")


@_register_command("load-export", "--folder", "--export")
def _load_export(args: Arguments) -> None:
    """Load historical JSON files into the lake."""
    exports.load_export(args.folder, args.lake, args.export)


@_register_command("archive", "--posts", *_STREAM_OPTIONS)
def _archive(args: Arguments) -> StreamingQuery:
    """Archive the post stream without running outlier detection."""
    return start_archive(args.topic(), args.lake, args.options())


@_register_command("counts", "--posts", *_STREAM_OPTIONS)
def _counts(args: Arguments) -> None:
    """Count words per 15-minute window and record the number of late mentions in each batch."""
    query = counts.start_word_counts(args.topic(), args.lake, args.options())
    with _stop_on_signal() as stop_event:
        supervise_queries(
            query,
            stop=stop_event,
            on_progress=partial(counts.record_late_data, args.lake),
        )


@_register_command("print-counts", "--posts", *_STREAM_OPTIONS)
def _print_counts(args: Arguments) -> StreamingQuery:
    """Print the 15-minute word counts as they change."""
    counts_df = counts.count_mentions(
        read_post_stream(args.topic(), args.lake, args.options()), args.options()
    )
    return start_console(counts_df, args.lake, "printed_counts", args.options())


@_register_command("sliding-counts", "--posts", *_STREAM_OPTIONS)
def _sliding_counts(args: Arguments) -> StreamingQuery:
    """Count words over a one-hour window that slides every 15 minutes."""
    return counts.start_sliding_counts(args.topic(), args.lake, args.options())


@_register_command("unique-counts", "--posts", *_STREAM_OPTIONS)
def _unique_counts(args: Arguments) -> StreamingQuery:
    """Count distinct posts per word and 15-minute window."""
    return counts.start_unique_post_counts(args.topic(), args.lake, args.options())


@_register_command("alerts", "--posts", *_STREAM_OPTIONS, *_DETECTOR_OPTIONS)
def _alerts(args: Arguments) -> StreamingQuery:
    """Raise at most one alert per word and hour, from closed windows."""
    return alerts.start_alerts(args.topic(), args.detector(), args.lake, args.options())


@_register_command(
    "feed",
    "--posts",
    "--subscriptions",
    *_STREAM_OPTIONS,
    *_DETECTOR_OPTIONS,
    "--console",
)
def _feed(args: Arguments) -> StreamingQuery:
    """Write each subscriber's live feed."""
    subscriptions_df = args.table("subscriptions")
    return keywords.start_feed(
        args.topic(),
        subscriptions_df,
        args.detector(),
        args.lake,
        args.options(),
        args.console,
    )


@_register_command("bursts", "--posts", "--subscriptions", *_STREAM_OPTIONS)
def _bursts(args: Arguments) -> StreamingQuery:
    """Track bursts of mentions for subscribed keywords."""
    return keywords.start_bursts(
        args.topic(), args.table("subscriptions"), args.lake, args.options()
    )


@_register_command("leaderboard", "--posts", *_STREAM_OPTIONS)
def _leaderboard(args: Arguments) -> StreamingQuery:
    """Maintain a leaderboard of the top ten challenges per hour."""
    return leaderboard.start_leaderboard(args.topic(), args.lake, args.options())


@_register_command("load-post-state", "--archive")
def _load_post_state(args: Arguments) -> None:
    """Initialize the post state table with each post's latest counts from the archive."""
    post_state.load_post_state(args.archived(), args.lake)


@_register_command("post-state", "--posts", *_STREAM_OPTIONS)
def _post_state(args: Arguments) -> StreamingQuery:
    """Upsert new observations into the post state table."""
    return post_state.start_post_state(args.topic(), args.lake, args.options())


@_register_command(
    "publish-counts", "--posts", "--counts", *_STREAM_OPTIONS, "--no-ids"
)
def _publish_counts(args: Arguments) -> StreamingQuery:
    """Publish updated word counts to the count topic."""
    output_topic = args.topic("counts")
    return publishers.start_count_publisher(
        args.topic(), output_topic, args.lake, args.options(), not args.no_ids
    )


@_register_command("publish-stats", "--counts", "--stats", *_STREAM_OPTIONS)
def _publish_stats(args: Arguments) -> StreamingQuery:
    """Publish all-time word statistics computed from the count topic."""
    return publishers.start_stats_publisher(
        args.topic("counts"), args.topic("stats"), args.lake, args.options()
    )


@_register_command("store-counts", "--counts", *_STREAM_OPTIONS)
def _store_counts(args: Arguments) -> StreamingQuery:
    """Store every message from the count topic as typed columns."""
    return consumers.start_count_consumer(
        args.topic("counts"), args.lake, args.options()
    )


@_register_command("store-stats", "--stats", *_STREAM_OPTIONS)
def _store_stats(args: Arguments) -> StreamingQuery:
    """Store every message from the statistics topic as typed columns."""
    return consumers.start_stats_consumer(
        args.topic("stats"), args.lake, args.options()
    )


@_register_command("join-stats", "--counts", "--stats", *_STREAM_OPTIONS)
def _join_stats(args: Arguments) -> StreamingQuery:
    """Join each count to its word's statistics from the preceding 30 minutes."""
    return consumers.start_stats_join(
        args.topic("counts"), args.topic("stats"), args.lake, args.options()
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in the `plans` package, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="buzzgauge", description="Trend and outlier analytics for posts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--lake",
            dest="lake_dir",
            required=True,
            help="root folder of tables and checkpoints",
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result (default: print its first rows)",
    )
    query_parser.add_argument(
        "--set",
        dest="parameters",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="its parameters",
    )
    return parser


def query_parameters(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the query parameters that can be set from the command line, with their defaults."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    scalar_params = [
        p
        for p in optional_params
        if isinstance(p.default, str | int | float) or p.annotation == str | None
    ]
    return {parameter.name: parameter.default for parameter in scalar_params}


def _bind_parameters(
    query: Callable[..., DataFrame], overrides: Sequence[str]
) -> Callable[..., DataFrame]:
    """Bind `NAME=VALUE` overrides to a query, casting each value to the type of its parameter's default."""
    defaults, kwargs = query_parameters(query), {}
    for name, separator, raw_value in (
        override.partition("=") for override in overrides
    ):
        if name not in defaults or not separator:
            raise SystemExit(
                f"--set takes NAME=VALUE. {query.__name__} has: {', '.join(defaults) or 'no parameters'}."
            )
        kwargs[name] = (
            raw_value if defaults[name] is None else type(defaults[name])(raw_value)
        )
    return partial(query, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv, Arguments())
    if args.command == "queries":
        for name, query in sorted(discover_queries().items()):
            parameters = "".join(
                f" [{parameter}]" for parameter in query_parameters(query)
            )
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}{parameters}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.spark = SparkSession.getActiveSession() or build_session(
        f"buzzgauge {args.command}"
    )
    if args.command == "query":
        result_df = _bind_parameters(discover_queries()[args.name], args.parameters)(
            args.spark, args.data
        )
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()
        return
    args.lake = Lake(args.spark, args.lake_dir)
    handler, _ = _COMMANDS[args.command]
    if streaming_query := handler(args):
        with _stop_on_signal() as stop_event:
            supervise_queries(streaming_query, stop=stop_event)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, and restore the previous signal handlers on exit."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
