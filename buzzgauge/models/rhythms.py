"""Cluster words by their hourly posting patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.functions.times import utc_hour
from buzzgauge.operators.mentions import mentions
from buzzgauge.session import checkpoint_dataframe


def compute_hourly_profiles(posts: DataFrame, min_mentions: int = 20) -> DataFrame:
    """Return the mention distribution by UTC hour and earliest peak hour for words with at least `min_mentions`."""
    hourly_counts = F.array(
        *[
            F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
            for hour in range(24)
        ]
    )
    return (
        mentions(posts, utc_hour("event_time").alias("hour"))
        .groupBy("words", "hour")
        .count()
        .groupBy("words")
        .agg(F.sum("count").alias("total_mentions"), hourly_counts.alias("by_hour"))
        .filter(F.col("total_mentions") >= min_mentions)
        .select(
            "words",
            "total_mentions",
            (F.array_position("by_hour", F.array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("by_hour", lambda count: count / F.col("total_mentions")).alias(
                "profile"
            ),
        )
    )


def cluster_hourly_profiles(
    posts: DataFrame, num_clusters: int = 6, min_mentions: int = 20, seed: int = 7
) -> DataFrame:
    """Group words into `num_clusters` k-means clusters by hourly profile, so that rare words can share a profile."""
    profiles = checkpoint_dataframe(
        compute_hourly_profiles(posts, min_mentions).sortWithinPartitions("words")
    )
    if profiles.select("profile").distinct().limit(2).count() < 2:
        return profiles.drop("profile").withColumn("cluster", F.lit(0))
    features = profiles.withColumn("profile", array_to_vector("profile"))
    k_means = KMeans(
        featuresCol="profile",
        predictionCol="cluster",
        k=num_clusters,
        maxIter=100,
        tol=1e-3,
        seed=seed,
    )
    return k_means.fit(features).transform(features).drop("profile")
