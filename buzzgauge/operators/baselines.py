"""Baselines: how often a word is usually mentioned in a quarter hour, and how much that varies."""

import datetime as dt
import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from buzzgauge.functions.measures import DEFAULT_RULE, OutlierRule, sample_stddev
from buzzgauge.functions.times import WINDOWS_PER_DAY
from buzzgauge.operators.mentions import sum_daily_counts, max_date_subquery
from buzzgauge.operators.relational import filter_not_null, get_top_k_per_group
from buzzgauge.session import num_partitions_for

BaselineSelection = Literal["oldest", "newest"]

BASELINE_DAYS = 7

# Relative slack that keeps a count which equals its limit from being clipped through rounding.
_ROUNDING_TOLERANCE = 1e-12


def rolling_baselines(
    counts: DataFrame, days: int = BASELINE_DAYS, rows: float | None = None
) -> DataFrame:
    """Per date and word, the mean and deviation of its last `days` daily counts, scaled to a quarter hour.

    Days on which the word has no row are skipped, so a rare word's frame reaches further back. The counts are
    already daily, so one shuffle by word serves both for adding up their shares and for the frames.

    Sizing that shuffle takes a further pass over `counts`, unless `rows` says about how many they are.
    """
    return _with_rolling_baseline(
        sum_daily_counts(_repartition_by_word(counts, rows=rows)), range(days)
    ).drop("total_mentions")


def get_trailing_counts(counts: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """The daily totals of each word that the frames of later dates can still reach."""
    return get_top_k_per_group(
        sum_daily_counts(_repartition_by_word(counts)),
        days - 1,
        ["words"],
        [F.desc("date")],
    ).drop("position")


def baseline_changes(
    shares: DataFrame, loads: Sequence[dt.date], days: int = BASELINE_DAYS
) -> DataFrame:
    """For each of `loads`, the rolling baselines whose frames hold a count that it created or raised, just after it.

    `shares` are daily counts with the `ingest_date` of the load that added them, which is null for those that were
    there before any load. `sync_action` is `inserted` if the load created the row's own count, else `updated`.
    """
    is_new = F.col("ingest_date").isin(list(loads))
    load = F.col("load")
    word = Window.partitionBy("words")
    in_order = Window.partitionBy("words", "ingest_date").orderBy("date")
    first_new = F.min(F.when(F.size("loads") > 0, F.col("date"))).over(word)
    # Only the dates within reach of a word's new counts are repeated for each of its loads.
    within_reach = (
        filter_not_null(_repartition_by_word(shares, repeats=len(loads)), "date")
        .groupBy("words", "date", "ingest_date")
        .agg(F.sum("total_mentions").alias("added"))
        .groupBy("words", "date")
        .agg(
            F.collect_list(F.struct("ingest_date", "added")).alias("shares"),
            F.collect_list(F.when(is_new, F.col("ingest_date"))).alias("loads"),
        )
        .withColumn(
            "is_near",
            F.coalesce(F.lead("date", days - 1).over(_word_date_window()), first_new)
            >= first_new,
        )
        .filter("is_near")
        .withColumn(
            "loads", F.array_distinct(F.flatten(F.collect_list("loads").over(word)))
        )
    )
    is_own = F.col("ingest_date").eqNullSafe(load)
    after_each_load = (
        within_reach.withColumn("load", F.explode("loads"))
        .select("words", "date", "load", F.inline("shares"))
        .filter(F.isnull("ingest_date") | (F.col("ingest_date") <= load))
        .groupBy("words", "load", "date")
        .agg(
            F.sum("added").alias("total_mentions"),
            F.every(is_own).alias("created"),
            F.some(is_own & (F.col("added") > 0)).alias("raised"),
        )
        .withColumnRenamed("load", "ingest_date")
        .withColumn(
            "changed",
            F.some(F.col("created") | F.col("raised")).over(
                in_order.rowsBetween(1 - days, 0)
            ),
        )
    )
    action = (
        F.when(F.col("created"), "inserted").otherwise("updated").alias("sync_action")
    )
    changed = _with_rolling_baseline(after_each_load, range(days), in_order).filter(
        "changed"
    )
    return changed.select(
        "ingest_date", "date", "words", "avg_mentions", "std_mentions", action
    )


def compute_prior_baselines(counts: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Per date and word, the rolling baseline that was known when that day began; `stats_date` is its last day."""
    dated = sum_daily_counts(counts).withColumn(
        "stats_date", F.lag("date").over(_word_date_window())
    )
    return _with_rolling_baseline(dated, range(1, days + 1)).drop("total_mentions")


def fill_missing_dates(counts: DataFrame, until: Column | None = None) -> DataFrame:
    """A row for every date from a word's first to `until`, by default the table's last, with 0 for absent days."""
    until = max_date_subquery(counts) if until is None else until
    gap_end = F.coalesce(F.date_sub(F.lead("date").over(_word_date_window()), 1), until)
    return (
        sum_daily_counts(counts)
        .withColumn("gap_end", gap_end)
        .select(
            "words",
            "total_mentions",
            F.posexplode(F.sequence("date", "gap_end")).alias("days_silent", "date"),
        )
        .withColumn(
            "total_mentions",
            F.when(F.col("days_silent") == 0, F.col("total_mentions")).otherwise(0),
        )
        .select("date", "words", "total_mentions")
    )


def compute_calendar_baselines(
    counts: DataFrame, days: int = BASELINE_DAYS
) -> DataFrame:
    """Rolling baselines over calendar days, in which a day without the word counts as 0.

    `std_mentions_sqrt` scales the daily deviation as if the day's quarter hours were independent.
    """
    baselines = _with_rolling_baseline(fill_missing_dates(counts), range(days))
    return baselines.withColumn(
        "std_mentions_sqrt", F.col("std_mentions") * math.sqrt(WINDOWS_PER_DAY)
    )


def compute_clipped_baselines(
    counts: DataFrame, factor: float = DEFAULT_RULE.factor
) -> DataFrame:
    """Whole-history baselines without spikes: days above mean + factor * deviation go, until none is left.

    Clipping only ever takes the largest counts, so what is held is always the n smallest. One sorted
    pass gives the statistics for every n, and a fold from the top finds where clipping comes to rest.
    No job is repeated, however many `rounds` a word needs.
    """
    smallest = (
        Window.partitionBy("words")
        .orderBy("total_mentions")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    held = F.struct(
        F.count("*").over(smallest).alias("days"),
        F.col("excess").alias("top_excess"),
        F.avg("excess").over(smallest).alias("mean_excess"),
        F.avg("total_mentions").over(smallest).alias("mean"),
        F.zeroifnull(F.stddev_samp("excess").over(smallest)).alias("deviation"),
    )

    def too_large(candidate: Column, judged_by: Column) -> Column:
        allowed = factor * (1 + _ROUNDING_TOLERANCE) * judged_by["deviation"]
        return candidate["top_excess"] - judged_by["mean_excess"] > allowed

    def clip(state: Column, candidate: Column) -> Column:
        # The first candidate that passes the current limit is what the current pass leaves behind.
        pass_ends = too_large(state["held"], state["held"]) & ~too_large(
            candidate, state["held"]
        )
        next_pass = F.struct(
            candidate.alias("held"), (state["rounds"] + 1).alias("rounds")
        )
        return F.when(pass_ends, next_pass).otherwise(state)

    everything = F.col("candidates")[0]
    at_rest = F.aggregate(
        "candidates", F.struct(everything.alias("held"), F.lit(0).alias("rounds")), clip
    )
    return (
        _subtract_word_min(sum_daily_counts(counts))
        .select("words", held.alias("held"))
        .groupBy("words")
        .agg(F.sort_array(F.collect_list("held"), asc=False).alias("candidates"))
        .select("words", everything["days"].alias("days"), F.inline(F.array(at_rest)))
        .select(
            "words",
            "rounds",
            F.col("held.days").alias("days_kept"),
            (F.col("days") - F.col("held.days")).alias("days_removed"),
            (F.col("held.mean") / WINDOWS_PER_DAY).alias("avg_mentions"),
            (F.col("held.deviation") / WINDOWS_PER_DAY).alias("std_mentions"),
        )
    )


def select_baselines(stats: DataFrame, pick: BaselineSelection = "newest") -> DataFrame:
    """One stored baseline per word, with its date in `stats_date`.

    A null date is older than any other. Among rows of one date the greatest mean, then deviation, wins.
    """
    return (
        stats.groupBy("words")
        .agg(_baseline_selection_expr(pick).alias("baseline"))
        .select("words", "baseline.*")
    )


def deduplicate_baselines(stats: DataFrame) -> DataFrame:
    """One stored baseline per date and word, chosen as in `pick_baselines`. Rows without a date are dropped."""
    greatest = F.max(F.struct("avg_mentions", "std_mentions")).alias("baseline")
    dated = stats.filter(F.col("date").isNotNull())
    return (
        dated.groupBy("date", "words")
        .agg(greatest)
        .select("date", "words", "baseline.*")
    )


def baseline_drift(stats: DataFrame, rule: OutlierRule = DEFAULT_RULE) -> DataFrame:
    """Each word's oldest and newest stored baseline side by side, with the alert thresholds they give."""
    ends = stats.groupBy("words").agg(
        _baseline_selection_expr("oldest").alias("oldest"),
        _baseline_selection_expr("newest").alias("newest"),
    )

    def describe(end: BaselineSelection) -> list[Column]:
        return [
            F.col(f"{end}.stats_date").alias(f"{end}_date"),
            F.col(f"{end}.avg_mentions").alias(f"{end}_avg"),
            rule.threshold(f"{end}.avg_mentions", f"{end}.std_mentions").alias(
                f"{end}_threshold"
            ),
        ]

    changed = rule.eligible("oldest.avg_mentions") != rule.eligible(
        "newest.avg_mentions"
    )
    return ends.select(
        "words",
        *describe("oldest"),
        *describe("newest"),
        changed.alias("eligibility_changed"),
    )


def compute_history_stats(window_counts: DataFrame) -> DataFrame:
    """Each word's mean and deviation over all windows that it has a count for."""
    return window_counts.groupBy("words").agg(
        F.count("*").alias("windows"),
        F.max("window_end").alias("latest_endtime"),
        F.avg("total_mentions").alias("avg_mentions"),
        F.stddev_samp("total_mentions").alias("std_mentions"),
    )


def compute_moving_average(
    window_counts: DataFrame, preceding: int = 2, following: int = 1
) -> DataFrame:
    """Smooth each word's series over its neighbouring rows. Windows without a count are skipped."""
    frame = (
        Window.partitionBy("words")
        .orderBy("window_end")
        .rowsBetween(-preceding, following)
    )
    smoothed = F.avg("total_mentions").over(frame).alias("rolling_average")
    return window_counts.select("words", "window_end", "total_mentions", smoothed)


def _repartition_by_word(
    counts: DataFrame, repeats: int = 1, rows: float | None = None
) -> DataFrame:
    """Deal stored counts out by word, to enough tasks for `repeats` copies of each row."""
    rows = counts.count() if rows is None else rows
    return counts.repartition(
        num_partitions_for(counts.sparkSession, rows * repeats), "words"
    )


def _word_date_window() -> WindowSpec:
    return Window.partitionBy("words").orderBy("date")


def _subtract_word_min(daily: DataFrame) -> DataFrame:
    """Add `excess`, a count minus its word's least. Deviations of these lose no digits when counts are large."""
    least = F.min("total_mentions").over(Window.partitionBy("words"))
    return daily.withColumn("excess", F.col("total_mentions") - least)


def _with_rolling_baseline(
    daily: DataFrame, rows_back: range, in_order: WindowSpec | None = None
) -> DataFrame:
    """Add the mean and deviation, per quarter hour, of the word's counts that lie `rows_back` rows before each one."""
    in_order = in_order or _word_date_window()
    frame = {
        f"back_{back}": F.lag("total_mentions", back).over(in_order)
        for back in rows_back
    }
    newest = next(iter(frame))
    # Sums of the differences from one of the counts lose no digits, however large the counts are.
    differences = [f"double(coalesce({count} - {newest}, 0))" for count in frame]
    sums = {
        "size": F.expr(" + ".join(f"int({count} IS NOT NULL)" for count in frame)),
        "total": F.expr(" + ".join(differences)),
        "squares": F.expr(
            " + ".join(f"{difference} * {difference}" for difference in differences)
        ),
    }
    size, total, squares = map(F.col, sums)
    baseline = {
        "avg_mentions": F.zeroifnull(
            F.try_divide(F.col(newest) * size.cast("double") + total, size)
            / WINDOWS_PER_DAY
        ),
        "std_mentions": sample_stddev(size, total, squares) / WINDOWS_PER_DAY,
    }
    return (
        daily.withColumns(frame)
        .withColumns(sums)
        .withColumns(baseline)
        .drop(*frame, *sums)
    )


def _baseline_selection_expr(pick: BaselineSelection) -> Column:
    baseline = F.struct(
        F.col("date").alias("stats_date"), "avg_mentions", "std_mentions"
    )
    if pick == "newest":
        return F.max(baseline)
    if pick == "oldest":
        return F.min_by(
            baseline, F.struct("date", -F.col("avg_mentions"), -F.col("std_mentions"))
        )
    raise ValueError(f"pick must be 'oldest' or 'newest', not {pick!r}")
