"""Live outlier detection: archive the post stream, count its words and flag counts far above their baseline."""

import datetime as dt
import logging
import threading
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzgauge.functions.measures import DEFAULT_RULE, OutlierRule
from buzzgauge.functions.times import calendar_parts
from buzzgauge.operators.baselines import BaselineSelection, select_baselines
from buzzgauge.operators.lookups import fits_broadcast, cache_partitioned_by_key
from buzzgauge.operators.mentions import explode_words, quarter_hour_start
from buzzgauge.operators.outliers import flag_outliers
from buzzgauge.operators.relational import filter_not_null
from buzzgauge.session import cached, checkpoint_dataframe
from buzzgauge.sources.files import HadoopPath
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import (
    BASELINES,
    COMPACTED_OUTLIERS,
    OUTLIER_IDS,
    OUTLIERS,
)
from buzzgauge.sources.topics import Topic
from buzzgauge.streaming.archive import start_archive
from buzzgauge.streaming.counts import (
    captions,
    count_occurrences,
    extract_word_occurrences,
    read_counts,
)
from buzzgauge.streaming.runtime import (
    LIVE_OPTIONS,
    StreamOptions,
    read_post_stream,
    start_query,
    supervise_queries,
)

log = logging.getLogger(__name__)

_WORD_WINDOW_KEY = ["words", "window_start"]


class Detector:
    """Flags outliers in batches of window counts using stored baselines, which are reloaded when they change.

    `read_stats` re-reads the baseline table. Its full history is reduced to one row per word only when `version`
    returns a new value. If `version` is omitted or returns None, changes are detected by listing the table's files on
    every batch, and a source without files is always reloaded.
    A failed read, for example while the nightly job replaces the files, is retried on the next batch.
    Baselines too large to broadcast are cached partitioned by word, so each batch shuffles only its own counts.
    """

    def __init__(
        self,
        read_stats: Callable[[], DataFrame],
        selection: BaselineSelection = "newest",
        rule: OutlierRule = DEFAULT_RULE,
        version: Callable[[], object] = lambda: None,
    ):
        self._read_stats = read_stats
        self._pick = selection
        self._rule = rule
        self._version = version
        self._loaded_version: object = None
        self._baselines: DataFrame | None = None

    @classmethod
    def of_lake(
        cls,
        lake: Lake,
        selection: BaselineSelection = "newest",
        rule: OutlierRule = DEFAULT_RULE,
    ) -> "Detector":
        """Create a detector that reloads the lake's baseline table whenever its version marker changes."""
        return cls(
            partial(lake.read, BASELINES),
            selection,
            rule,
            partial(lake.version, BASELINES),
        )

    def judge(self, counts: DataFrame) -> DataFrame:
        """Add each word's current baseline and the `outlier` flag."""
        try:
            self._refresh()
        except (Py4JJavaError, PySparkException):
            if self._baselines is None:
                raise
            log.warning(
                "Could not read the baselines; judging by the previous ones.",
                exc_info=True,
            )
        return flag_outliers(counts, self._baselines, self._rule)

    def _refresh(self) -> None:
        version = self._version() or set(self._read_stats().inputFiles())
        if version and version == self._loaded_version:
            return
        baselines = checkpoint_dataframe(
            select_baselines(self._read_stats(), self._pick)
        )
        stale_baselines = self._baselines
        self._baselines = (
            F.broadcast(baselines)
            if fits_broadcast(baselines)
            else cache_partitioned_by_key(baselines, ["words"])
        )
        self._loaded_version = version
        if stale_baselines is not None:
            stale_baselines.unpersist()


def start_detection(
    topic: Topic,
    detector: Detector,
    lake: Lake,
    options: StreamOptions = LIVE_OPTIONS,
    keep_ids: bool = True,
) -> StreamingQuery:
    """Write each updated 15-minute word count to `OUTLIERS`, with its baseline and outlier flag.

    The state holds one count per word and window. With `keep_ids`, post IDs bypass the state store and are written
    to `OUTLIER_IDS`, each once with its caption. IDs are kept only if their window is still open, as indicated by an
    updated count in the same batch.
    """

    def write_counts(updated_counts: DataFrame, batch_id: int) -> None:
        lake.write_batch(OUTLIERS, detector.judge(updated_counts), batch_id)

    def write_counts_and_ids(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            updated_counts = filter_not_null(batch_df, "total_mentions")
            # Safe to broadcast: the number of windows is bounded by the time range, not the data volume.
            open_windows = F.broadcast(
                updated_counts.select("window_start", "date").distinct()
            )
            counted_posts = (
                filter_not_null(batch_df, "id", "words")
                .drop("date")
                .join(open_windows, "window_start")
            )
            lake.write_batch(OUTLIER_IDS, counted_posts, batch_id)
            write_counts(updated_counts, batch_id)

    posts = read_post_stream(topic, lake, options)
    counts = count_occurrences(
        extract_word_occurrences(posts, options, read_twice=keep_ids), keep_ids=False
    ).drop("ids")
    if not keep_ids:
        return start_query(counts, write_counts, lake, OUTLIERS.name, options)
    ids = captions(posts, read_twice=True).select(
        F.col("text").alias("words"), quarter_hour_start(), "id"
    )
    return start_query(
        counts.unionByName(ids, allowMissingColumns=True),
        write_counts_and_ids,
        lake,
        OUTLIERS.name,
        options,
    )


def run_live(
    topic: Topic,
    detector: Detector,
    lake: Lake,
    options: StreamOptions = LIVE_OPTIONS,
    keep_ids: bool = True,
    stop: threading.Event | None = None,
) -> None:
    """Run archiving and detection concurrently until `stop` is set, either query fails or the backlog is processed."""
    archive_query = start_archive(topic, lake, options)
    try:
        supervise_queries(
            archive_query,
            start_detection(topic, detector, lake, options, keep_ids),
            stop=stop,
        )
    finally:
        archive_query.stop()


def read_outliers(lake: Lake, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Return the latest detection result per word and window, with the `year`, `month` and `day` of the window end.

    `ids` is null where no IDs were stored, and is computed only if the column is used. Each day is read from its
    compacted snapshot unless the stream has written to that day since compaction.
    """
    days = (
        sorted({*lake.days(OUTLIERS), *lake.days(COMPACTED_OUTLIERS)})
        if days is None
        else days
    )
    partitions = HadoopPath(lake.spark, lake.path(COMPACTED_OUTLIERS)).folder_values(
        "date=*/batches=*"
    )
    compacted_batch_counts = dict(
        sorted(
            (dt.date.fromisoformat(partition["date"]), int(partition["batches"]))
            for partition in partitions
        )
    )
    compacted_days = [
        day
        for day in days
        if day in compacted_batch_counts
        and compacted_batch_counts[day] >= _count_batch_partitions(lake, day)
    ]
    flagged_counts = _read_outliers_with_ids(
        lake, [day for day in days if day not in compacted_days]
    )
    if compacted_days:
        is_latest = F.concat_ws("/", "date", "batches").isin(
            [f"{day}/{compacted_batch_counts[day]}" for day in compacted_days]
        )
        flagged_counts = flagged_counts.unionByName(
            lake.read(COMPACTED_OUTLIERS, compacted_days)
            .filter(is_latest)
            .select(flagged_counts.columns)
        )
    calendar_cols = [
        part.alias(name) for name, part in calendar_parts("window_end").items()
    ]
    detection_cols = ["stats_date", "avg_mentions", "std_mentions", "outlier"]
    return flagged_counts.select(
        *_WORD_WINDOW_KEY,
        "window_end",
        "ids",
        "total_mentions",
        *calendar_cols,
        *detection_cols,
    )


def compact_outliers(lake: Lake, days: Sequence[dt.date]) -> None:
    """Compact the latest records of completed days into `COMPACTED_OUTLIERS`.

    Readers then scan a few large files per day instead of 1,440 small batch partitions.
    """
    for day in days:
        partition_values = {
            "date": F.lit(day),
            "batches": F.lit(_count_batch_partitions(lake, day)),
        }
        lake.replace(
            COMPACTED_OUTLIERS,
            _read_outliers_with_ids(lake, [day]).withColumns(partition_values),
        )


def _count_batch_partitions(lake: Lake, day: dt.date) -> int:
    return HadoopPath(lake.spark, lake.path(OUTLIERS)).count(f"date={day}/batch_id=*")


def _read_outliers_with_ids(lake: Lake, days: Sequence[dt.date]) -> DataFrame:
    word_mentions = explode_words(
        lake.read(OUTLIER_IDS, days).withColumnRenamed("words", "text"),
        "window_start",
        "id",
    )
    id_lists = word_mentions.groupBy(_WORD_WINDOW_KEY).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    ids = F.when(F.col("total_mentions") == 0, F.array()).otherwise(F.col("ids"))
    return (
        read_counts(lake, OUTLIERS, days)
        .join(id_lists, _WORD_WINDOW_KEY, "left")
        .withColumn("ids", ids)
    )
