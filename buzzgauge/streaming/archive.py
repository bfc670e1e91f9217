"""Archiving of the post stream to the data lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzgauge.operators.messages import (
    get_accepted_posts,
    get_rejected_messages,
    validate_posts,
)
from buzzgauge.session import cached
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import ARCHIVE, STREAM_QUARANTINE
from buzzgauge.sources.topics import Topic
from buzzgauge.streaming.runtime import LIVE_OPTIONS, StreamOptions, start_query


def start_archive(
    topic: Topic, lake: Lake, options: StreamOptions = LIVE_OPTIONS
) -> StreamingQuery:
    """Write valid posts to `ARCHIVE` and rejected messages to `STREAM_QUARANTINE`, exactly once, by arrival date."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            lake.write_batch(ARCHIVE, get_accepted_posts(batch_df), batch_id)
            lake.write_batch(
                STREAM_QUARANTINE, get_rejected_messages(batch_df), batch_id
            )

    validated = validate_posts(topic.stream(lake.spark, options.start))
    # Only quarantined messages need the raw payload, so avoid caching it for valid posts.
    validated = validated.withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )
    return start_query(validated, process_batch, lake, ARCHIVE.name, options, "append")
