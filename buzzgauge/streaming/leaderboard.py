"""A live hourly leaderboard of challenges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzgauge.operators.leaderboards import get_top_challenges, total_engagement
from buzzgauge.operators.posts import explode_challenges, get_timestamped_facts
from buzzgauge.operators.relational import filter_not_null, get_latest_per_key
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import HOURLY_CHALLENGE_TOTALS, HOURLY_LEADERBOARD
from buzzgauge.sources.topics import Topic
from buzzgauge.streaming.counts import with_window_bounds
from buzzgauge.streaming.runtime import (
    LIVE_OPTIONS,
    StreamOptions,
    apply_watermark,
    read_post_stream,
    start_query,
)


def start_leaderboard(
    topic: Topic, lake: Lake, options: StreamOptions = LIVE_OPTIONS, k: int = 10
) -> StreamingQuery:
    """Maintain each hour's top `k` challenges by engagement in `HOURLY_LEADERBOARD`.

    Each batch writes its updated totals and re-ranks only the affected hours.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.write_batch(HOURLY_CHALLENGE_TOTALS, batch_df, batch_id)
        totals = lake.read(
            HOURLY_CHALLENGE_TOTALS,
            lake.days_written(HOURLY_CHALLENGE_TOTALS, [batch_id]),
        )
        batch_totals = totals.filter(F.col("batch_id") == batch_id)
        # Safe to broadcast: the valid timestamp range spans only 600,000 hours.
        affected_totals = totals.join(
            F.broadcast(batch_totals.select("hour_start").distinct()), "hour_start"
        )
        ranked = get_top_challenges(
            get_latest_per_key(affected_totals, ["hour_start", "challenge_id"]),
            k,
            "hour_start",
        )
        lake.upsert(HOURLY_LEADERBOARD, ranked, ["hour_start"])

    facts = filter_not_null(
        get_timestamped_facts(
            read_post_stream(topic, lake, options, ["challenge_ids", "engagement"])
        ),
        "engagement",
    )
    hourly_totals = (
        apply_watermark(
            explode_challenges(facts, "event_time", "engagement"), "event_time", options
        )
        .groupBy("challenge_id", F.window("event_time", "1 hour"))
        .agg(F.count("*").alias("posts"), total_engagement())
    )
    hourly_totals = with_window_bounds(hourly_totals).withColumnRenamed(
        "window_start", "hour_start"
    )
    return start_query(
        hourly_totals, process_batch, lake, HOURLY_LEADERBOARD.name, options
    )


def read_leaderboard(lake: Lake) -> DataFrame:
    """Return the current top challenges for every hour."""
    return lake.read(HOURLY_LEADERBOARD).drop("date")
