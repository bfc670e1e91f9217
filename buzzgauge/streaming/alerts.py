"""Outlier alerts with a per-word cooldown, so that a sustained spike doesn't page someone every 15 minutes."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzgauge.functions.times import DAY, HOUR, add_seconds
from buzzgauge.session import checkpoint_dataframe
from buzzgauge.sources.lake import Lake, get_distinct_dates
from buzzgauge.sources.tables import ALERTS
from buzzgauge.sources.topics import Topic
from buzzgauge.streaming.counts import count_mentions, with_window_bounds
from buzzgauge.streaming.detection import Detector
from buzzgauge.streaming.runtime import (
    LIVE_OPTIONS,
    StreamOptions,
    read_post_stream,
    read_state,
    start_query,
)

# Streaming batch IDs start at 0, so this ID never collides with them.
_FLUSH_BATCH_ID = -1


def start_alerts(
    topic: Topic,
    detector: Detector,
    lake: Lake,
    options: StreamOptions = LIVE_OPTIONS,
    cooldown: int = HOUR,
) -> StreamingQuery:
    """Write to `ALERTS` each outlier that starts at least `cooldown` seconds after its word's last alert.

    Windows are evaluated when they close, so counts are final and windows arrive in order. Cooldowns
    are derived from the alerts table itself, so they survive restarts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = _find_new_alerts(
            detector.judge(batch_df), lake, cooldown, rewritten_batch=batch_id
        )
        if alerts is not None:
            lake.write_batch(ALERTS, alerts, batch_id)

    counts = count_mentions(read_post_stream(topic, lake, options), options)
    return start_query(counts, process_batch, lake, ALERTS.name, options, "append")


def flush_open_windows(detector: Detector, lake: Lake, cooldown: int = HOUR) -> None:
    """Raise alerts for windows that are still open after the input has ended.

    If the stream later resumes, it does not duplicate these alerts.
    """
    state = read_state(lake, ALERTS.name).select(
        "key.*", F.col("value.count").alias("total_mentions")
    )
    alerts = _find_new_alerts(detector.judge(with_window_bounds(state)), lake, cooldown)
    if alerts is not None:
        lake.append(ALERTS, alerts.withColumn("batch_id", F.lit(_FLUSH_BATCH_ID)))


def read_alerts(lake: Lake) -> DataFrame:
    """Return all alerts raised so far."""
    return lake.read(ALERTS).drop("date", "batch_id")


def _find_new_alerts(
    flagged_counts: DataFrame,
    lake: Lake,
    cooldown: int,
    rewritten_batch: int | None = None,
) -> DataFrame | None:
    """Return the outliers that are not suppressed by their word's cooldown.

    Each word's new outliers (at most one per 15 minutes) are scanned in time order, starting from its last alert.
    Most batches close no window and so have no outliers. For those, return None without reading the stored alerts.
    """
    outliers = checkpoint_dataframe(flagged_counts.filter(F.col("outlier") == 1))
    days = get_distinct_dates(outliers, "date")
    if not days:
        return None
    lookback_dates = {
        day - dt.timedelta(days=offset)
        for day in days
        for offset in range(math.ceil(cooldown / DAY) + 1)
    }
    recent_alerts = lake.read(ALERTS, lookback_dates).filter(
        ~F.col("batch_id").eqNullSafe(rewritten_batch)
    )
    last_alerts = recent_alerts.groupBy("words").agg(
        F.max("window_start").alias("last_alert")
    )

    def append_unless_in_cooldown(alerts: Column, outlier: Column) -> Column:
        last_alert_time = F.coalesce(
            F.try_element_at(alerts, F.lit(-1))["window_start"], "last_alert"
        )
        in_cooldown = outlier["window_start"] < add_seconds(last_alert_time, cooldown)
        return F.when(in_cooldown, alerts).otherwise(F.concat(alerts, F.array(outlier)))

    return (
        outliers.groupBy("words")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("window_start", "total_mentions", "date"))
            ).alias("outliers")
        )
        .join(last_alerts, "words", "left")
        .select(
            "words",
            F.inline(
                F.aggregate(
                    "outliers", F.slice("outliers", 1, 0), append_unless_in_cooldown
                )
            ),
        )
    )
