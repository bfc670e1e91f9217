"""Flattened views of nested post records, and metrics derived from successive observations of a post.

`posts` always refers to a DataFrame with the post record in `value`: the archive or a decoded topic.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzgauge.functions.measures import engagement
from buzzgauge.functions.times import HOUR, event_time, is_valid_timestamp, utc_date
from buzzgauge.operators.relational import filter_not_null
from buzzgauge.schemas import has_field

# Maps each flat column shared across analyses to its source fields in the post record.
FACT_FIELDS = {
    "id": ["itemInfos.id"],
    "text": ["itemInfos.text"],
    "user_id": ["authorInfos.userId"],
    "music_id": ["musicInfos.musicId"],
    "musician_name": ["musicInfos.authorName"],
    "challenge_ids": ["challengeInfoList.challengeId"],
    "challenge_name": ["challengeInfoList.challengeName"],
    "engagement": [
        "itemInfos.commentCount",
        "itemInfos.diggCount",
        "itemInfos.shareCount",
    ],
    "event_time": ["time_stamp"],
    "date": ["time_stamp"],
}

# These columns, in order, break ties between observations in the same second.
_STATE_COLUMNS = ("digg_count", "comment_count", "share_count", "user_id")


def with_post_facts(posts: DataFrame) -> DataFrame:
    """Add each `FACT_FIELDS` column whose source fields exist in `value`. Spark prunes any that a query doesn't use."""
    record_schema = posts.schema["value"].dataType
    available_facts = [
        name
        for name, fields in FACT_FIELDS.items()
        if all(has_field(record_schema, path) for path in fields)
    ]
    return posts.withColumns({name: _fact_columns()[name] for name in available_facts})


@cache
def _fact_columns() -> dict[str, Column]:
    raw_cols = {
        name: F.col(f"value.{fields[0]}") for name, fields in FACT_FIELDS.items()
    }
    timestamp = event_time(F.col("value.time_stamp"))
    return raw_cols | {
        "challenge_name": F.concat_ws("", raw_cols["challenge_name"]),
        "engagement": engagement(F.col("value.itemInfos")),
        "event_time": timestamp,
        "date": utc_date(timestamp),
    }


def get_timestamped_facts(posts: DataFrame) -> DataFrame:
    """Apply `with_post_facts` to posts that have a valid timestamp."""
    return with_post_facts(posts.filter(is_valid_timestamp(F.col("value.time_stamp"))))


def explode_challenges(facts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per post and distinct non-null `challenge_id`, retaining `keep_cols`."""
    challenge_id = F.explode(F.array_distinct("challenge_ids"))
    return filter_not_null(
        facts.select(*keep_cols, challenge_id.alias("challenge_id")), "challenge_id"
    )


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Flatten each archive row into a row of the relational post table, preserving its `ingest_date`.

    Challenge ids and names are each concatenated without a separator. `is_commerce` is null unless
    exactly one of the post's challenges has a non-null flag.
    """
    commerce_flags = F.array_compact("value.challengeInfoList.isCommerce")
    return with_post_facts(posts).select(
        F.col("value.authorInfos.uniqueId").alias("unique_id"),
        "user_id",
        F.concat_ws("", "challenge_ids").alias("challenge_id"),
        "challenge_name",
        F.when(F.array_size(commerce_flags) == 1, F.get(commerce_flags, 0)).alias(
            "is_commerce"
        ),
        F.col("value.itemInfos.commentCount").alias("comment_count"),
        F.col("value.itemInfos.diggCount").alias("digg_count"),
        "id",
        F.col("value.itemInfos.isActivityItem").alias("is_activity_item"),
        F.col("value.itemInfos.shareCount").alias("share_count"),
        "text",
        "musician_name",
        "music_id",
        F.col("value.musicInfos.musicName").alias("music_name"),
        F.col("value.time_stamp").alias("time_stamp"),
        F.col("engagement").alias("engagement_count"),
        "date",
        "ingest_date",
    )


def parse_creation_time() -> Column:
    """Parse a post's `createTime` as epoch seconds, returning null unless it is one to ten digits."""
    epoch_seconds = F.regexp_extract(
        "value.itemInfos.createTime", r"^[0-9]{1,10}\z", 0
    ).try_cast("bigint")
    return F.timestamp_seconds(epoch_seconds)


def to_post_states(posts: DataFrame) -> DataFrame:
    """Convert each post observation to a state row based on that observation alone."""
    return filter_not_null(get_timestamped_facts(posts), "id").select(
        "id",
        F.col("event_time").alias("first_seen"),
        F.col("event_time").alias("last_seen"),
        F.col("value.itemInfos.diggCount").alias("digg_count"),
        F.col("value.itemInfos.commentCount").alias("comment_count"),
        F.col("value.itemInfos.shareCount").alias("share_count"),
        "user_id",
    )


def combine_states(states: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge states by id, keeping the earliest `first_seen` and latest counts, regardless of row order or duplicates."""
    latest = F.max(F.struct("last_seen", *_STATE_COLUMNS))
    combined = states.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"), latest.alias("latest"), *aggregates
    )
    return combined.select("*", "latest.*").drop("latest")


def compute_engagement_growth(posts: DataFrame) -> DataFrame:
    """Compute the absolute and hourly engagement gain between consecutive observations of each post.

    Observations are deduplicated to one per second and sorted within each day. Only a day's last one
    is carried to the next active day, so a frequently observed post's full history is never sorted in one task.
    """
    observations = (
        filter_not_null(get_timestamped_facts(posts), "id", "engagement")
        .groupBy("id", F.col("event_time").alias("seen_at"))
        .agg(F.max("engagement").alias("engagement"))
    )
    observation = F.struct("seen_at", "engagement")
    day_window = Window.partitionBy("id", utc_date("seen_at")).orderBy("seen_at")
    intraday_pairs = observations.withColumns(
        {
            "previous": F.lag(observation).over(day_window),
            "ends_day": F.lead("seen_at").over(day_window).isNull(),
        }
    )
    is_first_of_day = F.col("previous").isNull()
    cross_day_pairs = (
        intraday_pairs.filter(is_first_of_day | F.col("ends_day"))
        .withColumn(
            "day_before",
            F.lag(observation).over(Window.partitionBy("id").orderBy("seen_at")),
        )
        .filter(is_first_of_day)
        .withColumn("previous", F.col("day_before"))
        .drop("day_before")
    )
    gain = F.try_subtract("engagement", "previous.engagement")
    elapsed_seconds = F.unix_seconds("seen_at") - F.unix_seconds("previous.seen_at")
    return filter_not_null(
        intraday_pairs.unionByName(cross_day_pairs), "previous"
    ).select(
        "id",
        "seen_at",
        F.col("previous.seen_at").alias("previous_seen_at"),
        "engagement",
        gain.alias("gain"),
        (gain.cast("double") * HOUR / elapsed_seconds).alias("gain_per_hour"),
    )
