"""A table of each post's current counts, backfilled from the archive and kept up to date by the stream.

Each batch writes one row per post it contains, without reading the table. Readers merge these with the latest snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from buzzgauge.operators.posts import combine_states, to_post_states
from buzzgauge.sources.change_log import COMPACTION_INTERVAL, ChangeLog
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import POST_STATE
from buzzgauge.sources.topics import Topic
from buzzgauge.streaming.runtime import StreamOptions, read_post_stream, start_query

HOURLY_OPTIONS = StreamOptions(interval="1 hour")


def load_post_state(archive: DataFrame, lake: Lake) -> None:
    """Backfill `POST_STATE` from the archive without overwriting newer records."""
    ChangeLog(lake, POST_STATE, combine_states).load(to_post_states(archive))


def start_post_state(
    topic: Topic,
    lake: Lake,
    options: StreamOptions = HOURLY_OPTIONS,
    compact_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Upsert each batch into `POST_STATE` by post ID. Late, duplicate and replayed messages are handled safely."""
    updates = to_post_states(
        read_post_stream(topic, lake, options, ["id", "user_id", "engagement"])
    )
    change_log = ChangeLog(lake, POST_STATE, combine_states, compact_every)
    return start_query(
        updates, change_log.add, lake, POST_STATE.name, options, "append"
    )


def read_post_state(lake: Lake) -> DataFrame:
    """Return one row per post with its first-seen and last-seen times and its latest counts."""
    return ChangeLog(lake, POST_STATE, combine_states).current()
