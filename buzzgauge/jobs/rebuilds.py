"""Full rebuilds of tables with one row per day and key.

Each job overwrites the dates present in its source and returns the written table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.functions.decoding import limit_arrow_batch_size
from buzzgauge.functions.times import utc_date
from buzzgauge.operators.leaderboards import total_engagement
from buzzgauge.operators.mentions import count_daily_mentions
from buzzgauge.operators.messages import current_counts, usable_counts
from buzzgauge.operators.posts import with_post_facts
from buzzgauge.operators.sketches import build_daily_author_sketches
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import (
    CHALLENGE_AUTHOR_SKETCHES,
    COMPACTED_COUNTS,
    DAILY_WORD_COUNTS,
    LEADERBOARDS,
)
from buzzgauge.sources.topics import Topic


def rebuild_word_counts(archive: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild mention counts per event date and word, regardless of ingest date."""
    lake.replace(DAILY_WORD_COUNTS, count_daily_mentions(with_post_facts(archive)))
    return lake.read(DAILY_WORD_COUNTS)


def rebuild_leaderboard(archive: DataFrame, lake: Lake, key: str) -> DataFrame:
    """Rebuild daily engagement per `challenge_name`, `user_id`, `music_id` or `musician_name`, highest first."""
    table = LEADERBOARDS[key]
    last_ingest_date = F.max("ingest_date").alias("last_ingest_date")
    lake.replace(
        table,
        with_post_facts(archive)
        .groupBy("date", key)
        .agg(total_engagement(), last_ingest_date),
    )
    return (
        lake.read(table)
        .drop("last_ingest_date")
        .orderBy(F.desc_nulls_last("total_engagement"))
    )


def rebuild_author_sketches(archive: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild one compact author sketch per day and challenge, used to estimate reach over any date range."""
    lake.replace(CHALLENGE_AUTHOR_SKETCHES, build_daily_author_sketches(archive))
    return lake.read(CHALLENGE_AUTHOR_SKETCHES)


def compact_counts(topic: Topic, lake: Lake) -> DataFrame:
    """Compact the count topic to the current version of each word and window, partitioned by window end date."""
    current = current_counts(usable_counts(topic.read(lake.spark)))
    with limit_arrow_batch_size(lake.spark):
        lake.replace(
            COMPACTED_COUNTS, current.withColumn("date", utc_date("window_end"))
        )
    return lake.read(COMPACTED_COUNTS).drop("date")
