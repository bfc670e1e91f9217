"""Input tables in the data directory, each stored as `NAME.parquet` (a single file or a directory of files)."""

from pyspark.sql import DataFrame, SparkSession

from buzzgauge.schemas import POST
from buzzgauge.sources.topics import FolderTopic

INPUT_COLUMNS = {
    "post_archive": f"ingest_date date, value {POST.simpleString()}",
    "post_captions": "post_id bigint, time_stamp double, text string",
    "post_dump": "file_name string, line_no bigint, line string",
    "word_counts": "date date, words string, total_mentions bigint",
    "word_stats": "date date, words string, avg_mentions double, std_mentions double",
    "keyword_subscriptions": "subscriber_id bigint, keyword string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, to avoid opening files for schema inference."""
    return spark.read.schema(INPUT_COLUMNS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_input_topic(data_dir: str, name: str) -> FolderTopic:
    """Return a topic stored in the data directory: `post_messages`, `count_messages` or `stats_messages`."""
    return FolderTopic(f"{data_dir}/{name}.parquet")
