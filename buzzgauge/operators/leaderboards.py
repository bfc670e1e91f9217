"""Engagement leaderboards. Sums that overflow 64 bits are null, as with per-post engagement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzgauge.operators.lookups import lookup_join
from buzzgauge.operators.posts import explode_challenges, get_timestamped_facts
from buzzgauge.operators.relational import filter_not_null, get_top_k_per_group
from buzzgauge.session import checkpoint_dataframe


def total_engagement(column: str = "engagement") -> Column:
    """Return an aggregate that sums non-null engagement values, or null if there are none."""
    return F.try_sum(column).alias("total_engagement")


def daily_engagement(facts: DataFrame, *keys: str) -> DataFrame:
    """Sum engagement by `date` and `keys`. Null dates and keys form their own groups."""
    return facts.groupBy("date", *keys).agg(total_engagement())


def get_top_challenges(totals: DataFrame, k: int, period_col: str) -> DataFrame:
    """Return the top `k` challenges by `total_engagement` per period, breaking ties by lowest id."""
    return get_top_k_per_group(
        totals, k, [period_col], [F.desc("total_engagement"), "challenge_id"]
    )


def aggregate_challenge_engagement(posts: DataFrame) -> DataFrame:
    """Aggregate daily post counts and engagement per challenge. A post counts in full toward each of its challenges."""
    challenge_arrays = get_timestamped_facts(posts).select(
        "date",
        "engagement",
        F.col("challenge_ids").alias("ids"),
        F.col("value.challengeInfoList.challengeName").alias("names"),
        F.col("value.challengeInfoList.isCommerce").alias("sponsored"),
    )
    entries = filter_not_null(
        challenge_arrays.select(
            "*", F.posexplode("ids").alias("entry", "challenge_id")
        ),
        "challenge_id",
    )
    # Count only a challenge's first entry in a post. Duplicates still contribute to its name and commerce flag.
    is_first_entry = (
        F.array_position("ids", F.col("challenge_id")) == F.col("entry") + 1
    )
    # Grouping by name keeps the large first step a hash aggregation; min() over a string would force a sort.
    totals_by_name = entries.groupBy(
        "date", "challenge_id", F.get("names", "entry").alias("challenge_name")
    ).agg(
        F.bool_or(F.get("sponsored", "entry").eqNullSafe(True)).alias("is_commerce"),
        F.count_if(is_first_entry).alias("posts"),
        F.sum(F.when(is_first_entry, F.col("engagement").cast("decimal(20,0)"))).alias(
            "engagement"
        ),
    )
    return totals_by_name.groupBy("date", "challenge_id").agg(
        F.min("challenge_name").alias("challenge_name"),
        F.bool_or("is_commerce").alias("is_commerce"),
        F.sum("posts").alias("posts"),
        F.sum("engagement").try_cast("bigint").alias("total_engagement"),
    )


def get_daily_top_posts(posts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` posts per day, ranked by each post's maximum observed engagement that day."""
    peak_engagement = (
        filter_not_null(get_timestamped_facts(posts), "id", "engagement")
        .groupBy("date", "id")
        .agg(F.max("engagement").alias("engagement"), F.count("*").alias("sightings"))
    )
    ranked = get_top_k_per_group(
        peak_engagement, k, ["date"], [F.desc("engagement"), "id"]
    )
    return ranked.select("date", "position", "id", "engagement", "sightings")


def build_commerce_rollup(posts: DataFrame) -> DataFrame:
    """Compare posts in sponsored challenges with other posts by day and segment. Subtotal rows have null keys."""
    segment = (
        F.when(F.array_contains("value.challengeInfoList.isCommerce", True), "commerce")
        .when(
            F.exists("value.challengeInfoList", lambda entry: entry.isNotNull()),
            "organic",
        )
        .otherwise("none")
    )
    # Pre-aggregate by author so the grouping sets expand daily author totals instead of every post.
    author_totals = (
        get_timestamped_facts(posts)
        .groupBy("date", segment.alias("segment"), "user_id")
        .agg(
            F.count("*").alias("posts"),
            F.count("engagement").alias("measured"),
            F.sum(F.col("engagement").cast("decimal(20,0)")).alias("engagement"),
        )
    )
    aggregates = [
        F.zeroifnull(F.sum("posts")).alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.sum("engagement").try_cast("bigint").alias("total_engagement"),
        F.try_divide(F.sum("engagement").cast("double"), F.sum("measured")).alias(
            "avg_engagement"
        ),
    ]
    # cube() would omit the grand total row for empty input.
    subtotals = author_totals.groupingSets(
        [["date", "segment"], ["date"], ["segment"]], "date", "segment"
    ).agg(*aggregates)
    return subtotals.unionByName(
        author_totals.agg(*aggregates), allowMissingColumns=True
    )


def compute_challenge_rank_changes(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` challenges by engagement, with their day-over-day rank change.

    The previous rank is one plus the number of challenges that ranked higher that day. This count
    is distributed across the cluster, whereas ranking a full day would sort it in a single task.
    """
    totals = checkpoint_dataframe(
        daily_engagement(
            explode_challenges(
                filter_not_null(get_timestamped_facts(posts), "engagement"),
                "date",
                "engagement",
            ),
            "challenge_id",
        )
    )
    previous_totals = totals.withColumn(
        "date", F.date_add("date", 1)
    ).withColumnRenamed("total_engagement", "was")
    top_challenges = checkpoint_dataframe(
        get_top_challenges(totals, k, "date").join(
            previous_totals, ["date", "challenge_id"], "left"
        )
    )
    comparison_totals = previous_totals.withColumnsRenamed(
        {"challenge_id": "rival_id", "was": "rival_was"}
    )
    ranks_at_or_above = (F.col("rival_was") > F.col("was")) | (
        (F.col("rival_was") == F.col("was"))
        & (F.col("rival_id") <= F.col("challenge_id"))
    )
    previous_ranks = (
        lookup_join(comparison_totals, top_challenges, ["date"])
        .filter(ranks_at_or_above)
        .groupBy("date", "position")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return top_challenges.join(previous_ranks, ["date", "position"], "left").select(
        "date",
        "position",
        "challenge_id",
        "total_engagement",
        "previous_position",
        (F.col("previous_position") - F.col("position")).alias("places_gained"),
    )


def compute_challenge_adoption(posts: DataFrame) -> DataFrame:
    """Count active, new and cumulative authors per day and challenge.

    `retention` is the fraction of the previous day's authors who posted again. Together these
    metrics distinguish a growing trend from one driven by the same few accounts.
    """
    author_window = Window.partitionBy("challenge_id", "user_id").orderBy("date")
    challenge_window = Window.partitionBy("challenge_id").orderBy(F.unix_date("date"))
    return (
        explode_challenges(
            filter_not_null(get_timestamped_facts(posts), "user_id"), "date", "user_id"
        )
        .distinct()
        .withColumn("days_away", F.datediff("date", F.lag("date").over(author_window)))
        .groupBy("date", "challenge_id")
        .agg(
            F.count("*").alias("authors"),
            F.count_if(F.col("days_away").isNull()).alias("new_authors"),
            F.count_if(F.col("days_away") == 1).alias("retained"),
        )
        .withColumn("authors_so_far", F.sum("new_authors").over(challenge_window))
        .withColumn(
            "retention",
            F.col("retained")
            / F.sum("authors").over(challenge_window.rangeBetween(-1, -1)),
        )
        .drop("retained")
    )


def compute_musician_momentum(posts: DataFrame, days: int = 3) -> DataFrame:
    """Compare engagement over the trailing `days` days with the preceding `days` days, per musician and active day."""
    musician_window = Window.partitionBy("musician_name").orderBy(F.unix_date("date"))
    recent_engagement = F.sum("engagement").over(
        musician_window.rangeBetween(1 - days, 0)
    )
    earlier_engagement = F.zeroifnull(
        F.sum("engagement").over(musician_window.rangeBetween(1 - 2 * days, -days))
    )
    momentum = F.when(
        F.col("earlier_engagement") > 0,
        F.col("recent_engagement") / F.col("earlier_engagement"),
    )
    return (
        filter_not_null(get_timestamped_facts(posts), "engagement", "musician_name")
        .groupBy("date", "musician_name")
        .agg(F.sum(F.col("engagement").cast("decimal(20,0)")).alias("engagement"))
        .select(
            "date",
            "musician_name",
            recent_engagement.try_cast("bigint").alias("recent_engagement"),
            earlier_engagement.try_cast("bigint").alias("earlier_engagement"),
        )
        .withColumn("momentum", momentum)
    )
