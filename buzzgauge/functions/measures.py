"""Engagement, standard deviation and the outlier rule."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def engagement(item_info: Column) -> Column:
    """Sum the comments, likes and shares of an `itemInfos` struct; null if any is null or the sum overflows 64 bits."""
    comments = item_info["commentCount"]
    likes = item_info["diggCount"]
    shares = item_info["shareCount"]
    # With a negative count, a partial sum can overflow although the total fits. Only such rows need decimals.
    exact_sum = (comments.cast("decimal(20,0)") + likes + shares).try_cast("bigint")
    return F.coalesce(F.try_add(F.try_add(comments, likes), shares), exact_sum)


def sample_stddev(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation from a count, a sum and a sum of squares; 0 for fewer than two values.

    For integers this rounds only at the end, unlike the online algorithm used by `stddev_samp`,
    so a count that equals its threshold compares as equal.
    """
    total = total.cast("double")
    variance_numerator = F.greatest(count * sum_of_squares - total * total, F.lit(0.0))
    return F.when(
        count > 1, F.sqrt(variance_numerator / (count * (count - 1)))
    ).otherwise(0.0)


@dataclass(frozen=True)
class OutlierRule:
    """A count is an outlier if it reaches `mean + factor * stddev` and the mean is at least `min_avg`.

    The minimum suppresses alerts for rare words, where any mention is far above the mean.
    """

    factor: float = 2.5
    min_avg: float = 1.0

    def threshold(self, avg: str = "avg_mentions", std: str = "std_mentions") -> Column:
        """Return the minimum count that qualifies as an outlier."""
        return F.col(avg) + self.factor * F.col(std)

    def eligible(self, avg: str = "avg_mentions") -> Column:
        """Return whether the baseline mean is high enough for outlier detection."""
        return F.col(avg) >= self.min_avg

    def holds(
        self,
        count: str = "total_mentions",
        avg: str = "avg_mentions",
        std: str = "std_mentions",
    ) -> Column:
        """Return whether the count is an outlier."""
        return (F.col(count) >= self.threshold(avg, std)) & self.eligible(avg)

    def flag(
        self,
        count: str = "total_mentions",
        avg: str = "avg_mentions",
        std: str = "std_mentions",
    ) -> Column:
        """Return 1 for an outlier and 0 otherwise, including when the baseline is missing."""
        return F.coalesce(self.holds(count, avg, std).cast("int"), F.lit(0))


DEFAULT_RULE = OutlierRule()
