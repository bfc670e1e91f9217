"""Raw archive maintenance: import, backfill, compaction and quarantine of undecodable messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.functions.decoding import limit_arrow_batch_size
from buzzgauge.operators.messages import (
    POSITION_COLUMNS,
    decode_posts,
    get_rejected_messages,
    validate_posts,
)
from buzzgauge.operators.posts import with_post_facts
from buzzgauge.operators.quality import find_missing_observations
from buzzgauge.session import (
    checkpoint_dataframe,
    prefer_hash_joins,
    num_partitions_for,
)
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import ARCHIVE, ARCHIVE_BY_EVENT_DATE, TOPIC_QUARANTINE
from buzzgauge.sources.topics import Topic

# Streaming batch IDs start at 0, so these never collide with the stream's archive partitions.
IMPORT_BATCH = -1
BACKFILL_BATCH = -2

# A full post takes about as much memory as this many narrow rows.
_ROWS_PER_POST = 10


def import_archive(archive_df: DataFrame, lake: Lake) -> None:
    """Import full days from an existing archive into the lake. Re-importing a day overwrites its previous import."""
    lake.write_batch(ARCHIVE, archive_df, IMPORT_BATCH)


def backfill(topic: Topic, lake: Lake) -> DataFrame:
    """Append deduplicated observations that are in the topic but missing from the archive, and return their keys.

    The comparison shuffles only IDs and timestamps. Full posts are decoded again only for the few missing rows.
    Their messages are selected by a hash join on position, so no task has to buffer and sort its part of the topic.
    """
    messages_df = topic.read(lake.spark)
    missing_df = checkpoint_dataframe(
        find_missing_observations(messages_df, lake.read(ARCHIVE))
    )
    posts_df = decode_posts(
        messages_df.join(missing_df, list(POSITION_COLUMNS), "left_semi")
    )
    with limit_arrow_batch_size(lake.spark), prefer_hash_joins(
        lake.spark, _ROWS_PER_POST * missing_df.count()
    ):
        lake.append(ARCHIVE, posts_df.withColumn("batch_id", F.lit(BACKFILL_BATCH)))
    return missing_df


def repartition_by_event_date(archive_df: DataFrame, lake: Lake) -> DataFrame:
    """Write the posts partitioned by event date, dropping exact duplicates, and return row counts per date.

    The source archive is not modified. Full posts are shuffled only once: range partitioning by date and hash
    co-locates duplicates and produces evenly sized files even when the dates are skewed.
    """
    posts_df = with_post_facts(archive_df).select(
        "date", F.xxhash64("value").alias("hash"), "value"
    )
    partitioned_df = posts_df.repartitionByRange(
        num_partitions_for(lake.spark, _ROWS_PER_POST * archive_df.count()),
        "date",
        "hash",
    )
    lake.replace(ARCHIVE_BY_EVENT_DATE, partitioned_df.distinct(), rebalance=False)
    source_df = with_post_facts(archive_df).select("date", "ingest_date")
    written_df = lake.read(ARCHIVE_BY_EVENT_DATE).select(
        "date", F.lit(True).alias("kept")
    )
    return (
        source_df.unionByName(written_df, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            F.count_if(F.col("kept").isNull()).alias("rows_read"),
            F.count_if(F.col("ingest_date") != F.col("date")).alias("rows_misfiled"),
            F.count("kept").alias("rows_kept"),
        )
    )


def quarantine_topic(topic: Topic, lake: Lake) -> None:
    """Quarantine every undecodable message in the post topic with its position, payload and rejection reason.

    Previously quarantined messages are retained even after they expire from the topic.
    """
    rejected_df = get_rejected_messages(
        validate_posts(topic.read(lake.spark), facts=[])
    )
    with limit_arrow_batch_size(lake.spark):
        lake.append(
            TOPIC_QUARANTINE,
            rejected_df.join(
                lake.read(TOPIC_QUARANTINE), list(POSITION_COLUMNS), "left_anti"
            ),
        )
