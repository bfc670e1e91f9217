"""Load historical exports: text files with one JSON post per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzgauge.functions.decoding import limit_arrow_batch_size, with_decoded_record
from buzzgauge.functions.times import utc_date
from buzzgauge.operators.posts import parse_creation_time, with_post_facts
from buzzgauge.schemas import POST
from buzzgauge.session import cached
from buzzgauge.sources.lake import Lake
from buzzgauge.sources.tables import EXPORT_QUARANTINE, EXPORTED_POSTS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as `file_name` and `line` columns. A multipart file is a `file_name=NAME` partition directory."""
    if "file_name" in spark.read.text(path).columns:
        parts = spark.read.schema("line string, file_name string").text(path)
        return parts.select("file_name", "line").fillna("", ["file_name"])
    # Spark reports the name URI-encoded, so a plus sign is literal and must not be decoded as a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return spark.read.text(path).select(
        file_name.alias("file_name"), F.col("value").alias("line")
    )


def load_export(path: str, lake: Lake, export_name: str) -> None:
    """Load an export's posts, partitioned by creation date, and quarantine lines that are not JSON objects.

    `export_name` identifies the batch: reloading it overwrites its rows without affecting other exports.
    """
    lines = read_lines(lake.spark, path).filter(F.col("line").rlike(r"[^ \t]"))
    messages = lines.select(
        "file_name",
        F.col("line").cast("binary").alias("value"),
        F.lit(export_name).alias("export"),
    )
    with limit_arrow_batch_size(lake.spark), cached(
        with_decoded_record(messages, POST, python_literals=False)
    ) as decoded:
        posts = decoded.filter(F.col("reason").isNull()).withColumn(
            "value", F.col("record")
        )
        partition_spec = {"export": [export_name]}
        lake.replace(
            EXPORTED_POSTS,
            posts.withColumn("created_date", utc_date(parse_creation_time())),
            owned=partition_spec,
        )
        invalid = decoded.filter(F.col("reason").isNotNull())
        lake.replace(
            EXPORT_QUARANTINE,
            invalid.withColumn("line", F.col("value").cast("string")),
            owned=partition_spec,
        )


def summarize_export(lake: Lake) -> DataFrame:
    """Return one row per loaded line, with a validity flag and the main fields of each valid post."""
    valid = with_post_facts(lake.read(EXPORTED_POSTS)).select(
        "file_name",
        F.lit(True).alias("is_valid"),
        "id",
        "user_id",
        "text",
        parse_creation_time().alias("created_at"),
        "engagement",
    )
    invalid = lake.read(EXPORT_QUARANTINE).select(
        "file_name", F.lit(False).alias("is_valid")
    )
    return valid.unionByName(invalid, allowMissingColumns=True)
