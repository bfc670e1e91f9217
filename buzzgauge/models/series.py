"""Time series models for daily word counts.

Each word gets its own model. The fits are closed-form expressions over windows partitioned by word, so all words
are fitted at once, in the JVM, after a single shuffle of their daily totals.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from buzzgauge.functions.measures import DEFAULT_RULE
from buzzgauge.operators.baselines import BASELINE_DAYS, fill_missing_dates
from buzzgauge.operators.mentions import sum_daily_counts, max_date_subquery
from buzzgauge.operators.relational import get_top_k_per_group
from buzzgauge.session import materialize

# An RMSE below this value is treated as rounding error on a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-6

# Forecasts use the full history, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 28
# A day is a spike if it is far above the rolling median over this many days on either side.
_SPIKE_WINDOW_DAYS = 14
# Added to the sums that estimate the slope and weekday factor, shrinking them towards 0 and 1 when data is sparse.
_SLOPE_REGULARIZATION = 100.0
_WEEKDAY_REGULARIZATION = 10.0


def find_trend_outliers(
    counts: DataFrame, factor: float = DEFAULT_RULE.factor, min_days: int = 14
) -> DataFrame:
    """Return the days on which a word exceeds its trend and weekly seasonality by at least `factor` times the RMSE.

    The fit is least squares with one slope and an intercept per weekday. Centring day and count within
    each weekday removes the intercepts and leaves a regression through the origin.
    """
    word_window = Window.partitionBy("words")
    weekday_window = Window.partitionBy("words", F.weekday("date"))
    day = F.unix_date("date")
    count = F.col("total_mentions")
    slope = F.try_divide(
        F.sum(F.col("x") * F.col("y")).over(word_window),
        F.sum(F.col("x") * F.col("x")).over(word_window),
    )
    return (
        fill_missing_dates(counts)
        .withColumns(
            {
                "x": day - F.avg(day).over(weekday_window),
                "y": count - F.avg(count).over(weekday_window),
            }
        )
        .withColumns(
            {
                "excess": F.col("y") - slope * F.col("x"),
                "days": F.count("*").over(word_window),
            }
        )
        .withColumn(
            "rmse", F.sqrt(F.avg(F.col("excess") * F.col("excess")).over(word_window))
        )
        .filter((F.col("days") >= min_days) & (F.col("rmse") >= _PERFECT_FIT_TOLERANCE))
        .filter(F.col("excess") >= factor * F.col("rmse"))
        .select("date", "words", "total_mentions", "excess", "rmse")
    )


def find_level_shifts(
    counts: DataFrame, min_days: int = BASELINE_DAYS, min_score: float = 5.0
) -> DataFrame:
    """Return words with a sustained level shift in daily mentions, which invalidates their older baselines.

    The change point is the date where a two-level model fits best, with at least `min_days` on either side.
    A shift is reported if the levels differ by at least `min_score` standard errors and the step explains the series
    better than a linear trend. The residual variance is floored at the Poisson variance.
    """
    word_window = Window.partitionBy("words")
    preceding_window = word_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    count = F.col("total_mentions").cast("double")
    day = F.unix_date("date")
    days, days_before, total, explained_by_step = map(
        F.col, ["days", "days_before", "total", "explained_by_step"]
    )
    window_stats = {
        "days": F.count("*").over(word_window),
        "total": F.sum(count).over(word_window),
        "variation": F.regr_syy(count, day).over(word_window),
        "trend_fit": F.regr_r2(count, day).over(word_window),
        "days_before": F.count("*").over(preceding_window),
        "total_before": F.sum(count).over(preceding_window),
    }
    shift = F.col("level_after") - F.col("level_before")
    candidates = (
        fill_missing_dates(counts)
        .withColumns(window_stats)
        .filter(days_before.between(min_days, days - min_days))
        .withColumn("level_before", F.col("total_before") / days_before)
        .withColumn(
            "level_after", (total - F.col("total_before")) / (days - days_before)
        )
        .withColumn(
            "explained_by_step",
            shift * shift * days_before * (days - days_before) / days,
        )
    )
    residual_variance = F.greatest(
        (F.col("variation") - explained_by_step) / (days - 2), total / days
    )
    return (
        get_top_k_per_group(
            candidates, 1, ["words"], [explained_by_step.desc(), "date"]
        )
        .withColumn("score", F.sqrt(F.try_divide(explained_by_step, residual_variance)))
        .filter(
            (F.col("score") >= min_score)
            & (explained_by_step > F.col("trend_fit") * F.col("variation"))
        )
        .select(
            "words",
            F.col("date").alias("shift_date"),
            "level_before",
            "level_after",
            "score",
        )
    )


def forecast_mentions(
    counts: DataFrame,
    as_of_date: Column,
    horizon_days: int = 7,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each word's mentions for `horizon_days` days after `as_of_date`, using all counts through that date.

    The model is a linear trend times a weekday factor, fitted with exponentially decaying weights. It is fitted twice
    for robustness to spikes: first excluding them, then with outliers replaced by the initial fitted values.
    """
    spike_window = (
        Window.partitionBy("words")
        .orderBy("date")
        .rowsBetween(-_SPIKE_WINDOW_DAYS, _SPIKE_WINDOW_DAYS)
    )
    series = (
        fill_missing_dates(
            counts.filter(F.col("date") <= as_of_date),
            until=F.date_add(as_of_date, horizon_days),
        )
        .withColumn("day", F.datediff("date", as_of_date).cast("double"))
        .withColumn("weight", F.pow(2.0, F.col("day") / half_life))
        .withColumn(
            "seen", F.when(F.col("day") <= 0, F.col("total_mentions").cast("double"))
        )
        .withColumn("median", F.percentile("seen", 0.5).over(spike_window))
    )
    observed, fitted = F.col("seen"), F.col("fitted")
    initial_fit = _fit_weighted_least_squares(
        series,
        F.when(
            observed <= 2 * F.col("median") + _poisson_margin(F.col("median")), observed
        ),
    )
    final_fit = _fit_weighted_least_squares(
        initial_fit,
        F.when(
            F.abs(observed - fitted) > 0.4 * fitted + _poisson_margin(fitted), fitted
        ).otherwise(observed),
    )
    return final_fit.filter(F.col("day") > 0).select(
        "words", "date", F.round(fitted, 6).alias("forecast_mentions")
    )


def backtest_forecast(counts: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecast the last `test_days` days from earlier data, alongside actuals and a rolling mean baseline."""
    totals = materialize(sum_daily_counts(counts))
    cutoff_date = F.date_sub(max_date_subquery(totals), test_days)
    rolling_means = (
        get_top_k_per_group(
            totals.filter(F.col("date") <= cutoff_date),
            BASELINE_DAYS,
            ["words"],
            [F.desc("date")],
        )
        .groupBy("words")
        .agg(F.avg("total_mentions").alias("rolling_mean"))
    )
    return (
        forecast_mentions(totals, cutoff_date, test_days)
        .join(rolling_means, "words")
        .join(totals.filter(F.col("date") > cutoff_date), ["words", "date"], "left")
        .withColumn("actual_mentions", F.zeroifnull("total_mentions"))
        .select("words", "date", "actual_mentions", "rolling_mean", "forecast_mentions")
    )


def _poisson_margin(expected: Column) -> Column:
    """Return the noise margin around an expected count: three Poisson standard deviations."""
    return 3 * F.sqrt(expected + 1)


def _fit_weighted_least_squares(series: DataFrame, target: Column) -> DataFrame:
    """Add `fitted` for every day, using weighted least squares over the days with a non-null `target`."""
    word_window = Window.partitionBy("words")
    weekday_window = Window.partitionBy("words", F.weekday("date"))
    y = F.col("target")
    x = F.col("day") - F.col("mean_day")
    mean = F.col("mean")

    def weighted_sum(value: Column, window: WindowSpec = word_window) -> Column:
        return F.sum(F.when(y.isNotNull(), F.col("weight") * value)).over(window)

    total_weight = weighted_sum(F.lit(1))
    means = {
        "mean": F.try_divide(weighted_sum(y), total_weight),
        "mean_day": F.try_divide(weighted_sum(F.col("day")), total_weight),
    }
    slope = weighted_sum(x * y) / (weighted_sum(x * x) + _SLOPE_REGULARIZATION)
    weekday_factor = (weighted_sum(y, weekday_window) + _WEEKDAY_REGULARIZATION) / (
        weighted_sum(F.col("trend"), weekday_window) + _WEEKDAY_REGULARIZATION
    )
    return (
        series.withColumn("target", target)
        .withColumns(means)
        .withColumn("trend", F.greatest(mean + slope * x, 0.1 * mean))
        .withColumn("fitted", F.col("trend") * F.coalesce(weekday_factor, F.lit(1.0)))
    )
