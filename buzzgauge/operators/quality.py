"""Data quality checks on the archive and post topic, for issues that distort results without failing a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.functions.decoding import limit_arrow_batch_size
from buzzgauge.functions.measures import DEFAULT_RULE
from buzzgauge.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    event_time,
    period_start,
    add_seconds,
    utc_date,
)
from buzzgauge.operators.baselines import BASELINE_DAYS
from buzzgauge.operators.mentions import count_posts_per_window
from buzzgauge.operators.messages import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    decode_posts,
    validate_posts,
)
from buzzgauge.operators.posts import with_post_facts, get_timestamped_facts
from buzzgauge.operators.relational import (
    filter_not_null,
    consecutive_run_id,
    with_running_max,
)
from buzzgauge.session import checkpoint_dataframe

LATENESS_SECONDS = 15 * 60


def compute_archive_quality(archive: DataFrame) -> DataFrame:
    """Count the rows failing each quality check per `ingest_date`. A row can fail multiple checks."""
    item = F.col("value.itemInfos")
    failure_conditions = {
        "null_posts": F.col("value").isNull(),
        "missing_id": F.col("id").isNull(),
        "missing_time": F.col("event_time").isNull(),
        "missing_text": F.col("text").isNull() | (F.col("text") == ""),
        "missing_counts": item["commentCount"].isNull()
        | item["diggCount"].isNull()
        | item["shareCount"].isNull(),
        "author_mismatch": item["authorId"] != F.col("user_id"),
        "other_day": F.col("date") != F.col("ingest_date"),
    }
    return (
        with_post_facts(archive)
        .select(
            "ingest_date",
            "id",
            *[condition.alias(name) for name, condition in failure_conditions.items()],
        )
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(name).alias(name) for name in failure_conditions],
            (F.count("id") - F.count_distinct("id")).alias("repeated_ids"),
        )
    )


def find_archive_outages(
    archive: DataFrame, max_volume_ratio: float = 0.25, days: int = BASELINE_DAYS
) -> DataFrame:
    """Find time ranges in the archive that have abnormally low post volume and need a backfill.

    A 15-minute window's expected volume is the median for the same window on the previous `days` days,
    which is robust to earlier outages and spikes. A window is part of an outage if its volume is below
    `max_volume_ratio` times that and the drop is statistically significant. Unfilled gaps lower a week of baselines.
    """
    post_count = F.col("posts")
    expected_count = F.col("usual_posts")
    days_later = F.col("days_later")
    # Replicate each window onto the following days, which also creates rows for windows with no posts.
    replicated = count_posts_per_window(archive).withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    prior_volumes = F.sort_array(
        F.collect_list(F.when(days_later > 0, F.col("window_posts"))), asc=False
    )
    return (
        replicated.groupBy(
            F.timestamp_seconds(
                F.unix_seconds("window_start") + days_later * DAY
            ).alias("window_start")
        )
        .agg(
            F.sum(F.when(days_later == 0, F.col("window_posts")).otherwise(0)).alias(
                "posts"
            ),
            F.zeroifnull(F.get(prior_volumes, days // 2)).alias("usual_posts"),
        )
        .filter(utc_date("window_start") <= archive.agg(F.max("ingest_date")).scalar())
        .filter(
            (post_count < max_volume_ratio * expected_count)
            & (
                post_count
                <= expected_count - DEFAULT_RULE.factor * F.sqrt(expected_count)
            )
        )
        .withColumn("outage", consecutive_run_id())
        .groupBy("outage")
        .agg(
            F.min("window_start").alias("outage_start"),
            add_seconds(F.max("window_start"), QUARTER_HOUR).alias("outage_end"),
            F.sum(post_count).alias("posts"),
            F.sum(expected_count).alias("usual_posts"),
        )
        .drop("outage")
    )


def compute_topic_health(
    messages: DataFrame, delay_threshold_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute volume, decoding failure and delay metrics per topic partition and arrival hour."""
    delay_seconds = F.unix_seconds("msg_time") - F.unix_seconds(
        event_time(F.col("record.time_stamp"))
    )
    return (
        validate_posts(messages, facts=[])
        .groupBy("msg_partition", period_start("msg_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.zeroifnull(F.octet_length("value"))).alias("total_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("reason").alias("invalid_messages"),
            F.max(delay_seconds).alias("max_delay_seconds"),
            F.count_if(delay_seconds > delay_threshold_seconds).alias("delayed_posts"),
        )
    )


def with_max_prior_event_time(arrivals: DataFrame) -> DataFrame:
    """Add each post's `window_end`, and the maximum event time of all earlier arrivals as `front`."""
    window_end = add_seconds(period_start("event_time"), QUARTER_HOUR)
    with limit_arrow_batch_size(arrivals.sparkSession):
        return with_running_max(
            arrivals, "event_time", ARRIVAL_ORDER, "front"
        ).withColumn("window_end", window_end)


def is_late(lateness_seconds: int) -> Column:
    """Return whether a `with_max_prior_event_time` row's window ended at least `lateness_seconds` before `front`."""
    return add_seconds("window_end", lateness_seconds) <= F.col("front")


def late_posts(
    messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Return posts whose window ended at least `lateness_seconds` before the maximum event time of earlier arrivals.

    A stream with that watermark delay may drop them, depending on its micro-batch boundaries.
    """
    arrivals = get_timestamped_facts(decode_posts(messages, ["id"])).select(
        *ARRIVAL_ORDER, "id", "event_time"
    )
    return (
        with_max_prior_event_time(arrivals)
        .filter(is_late(lateness_seconds))
        .withColumn(
            "seconds_behind", F.unix_seconds("front") - F.unix_seconds("event_time")
        )
        .select(*POSITION_COLUMNS, "id", "event_time", "window_end", "seconds_behind")
    )


def find_missing_observations(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Find (id, event_time) pairs in the topic that are missing from the archive, with their first message's position.

    The topic retains days of data and the archive years, so only archived posts in the topic's event hours are shuffled.
    """
    observation_keys = ["id", "event_time"]
    hour = period_start("event_time", HOUR).alias("hour")
    with limit_arrow_batch_size(messages.sparkSession):
        delivered = checkpoint_dataframe(
            filter_not_null(get_timestamped_facts(decode_posts(messages, ["id"])), "id")
            .groupBy(*observation_keys)
            .agg(
                F.count("*").alias("deliveries"),
                F.min(F.struct(*ARRIVAL_ORDER, "ingest_date")).alias("first"),
            )
        )
    # Safe to broadcast: valid timestamps span 600,000 hours.
    topic_hours = F.broadcast(delivered.select(hour).distinct())
    filtered_archive = (
        filter_not_null(get_timestamped_facts(archive), "id")
        .select(*observation_keys, hour)
        .join(topic_hours, "hour", "left_semi")
    )
    archived = filtered_archive.select(observation_keys).distinct()
    return delivered.join(archived, observation_keys, "left_anti").select(
        *observation_keys,
        "deliveries",
        "first.msg_partition",
        "first.msg_offset",
        "first.ingest_date",
    )
