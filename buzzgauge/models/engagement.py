"""Predict a post's engagement from its author and content.

Authors, sounds, challenges and words have too many distinct values to get one coefficient each. Instead, each
value is target-encoded as the deviation of its earlier posts from the global mean. Spark joins these encodings
from a lookup table, and a small linear regression combines them.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.functions.text import distinct_words
from buzzgauge.operators.lookups import fits_broadcast, lookup_join
from buzzgauge.operators.posts import with_post_facts
from buzzgauge.operators.relational import filter_not_null
from buzzgauge.session import cached, num_partitions_for, materialize

# Smoothing pseudo-count per categorical feature, which shrinks each value's encoding towards the global mean.
CATEGORICAL_PRIORS = {"author": 1, "sound": 10, "challenge": 20, "word": 50}
_NUMERIC_FEATURES = (
    "log_challenges",
    "log_length",
    "log_duration",
    "is_sponsored",
    "is_activity",
)
_NUM_FOLDS = 5
# Sentinel fold index for new posts. It selects the encoding learned from all examples.
_ALL_FOLDS = _NUM_FOLDS


@dataclass(frozen=True)
class EngagementModel:
    """Predicts ln(1 + engagement), or 0 if there were no training examples."""

    effects: DataFrame  # trait, effects: one encoding per held-out fold, followed by the one from all folds
    is_small: bool  # whether `effects` can be broadcast
    regression: LinearRegressionModel | None

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return `id`, `label` and `prediction` per `build_post_examples` row. Unseen categories count as average."""
        if self.regression is None:
            return examples.select("id", "label", F.lit(0.0).alias("prediction"))
        features = _build_features(
            _with_fold_and_id(examples, F.lit(_ALL_FOLDS)), self.effects, self.is_small
        )
        return self.regression.transform(_vectorize_features(features)).select(
            "id", "label", "prediction"
        )


def build_post_examples(posts: DataFrame) -> DataFrame:
    """Return one row per post id with its features and ln(1 + maximum engagement) as the `label`."""
    challenges = F.array_distinct("challenge_ids")
    sizes = [
        F.array_size(challenges),
        F.length("text"),
        F.col("value.itemInfos.video.videoMeta.Duration"),
    ]
    flags = [
        F.array_contains("value.challengeInfoList.isCommerce", True),
        F.col("value.itemInfos.isActivityItem"),
    ]
    values = [F.log1p(F.greatest(size, F.lit(0))) for size in sizes] + [
        flag.eqNullSafe(True) for flag in flags
    ]
    numeric_cols = [
        value.cast("double").alias(name)
        for name, value in zip(_NUMERIC_FEATURES, values, strict=True)
    ]
    # The choice of record that supplies a post's features must not depend on its engagement counts.
    post_features = F.max(
        F.struct(
            "user_id",
            "music_id",
            challenges.alias("challenge_ids"),
            "text",
            *numeric_cols
        )
    )
    return (
        filter_not_null(with_post_facts(posts), "id")
        .groupBy("id")
        .agg(F.log1p(F.max("engagement")).alias("label"), post_features.alias("post"))
        .select("id", "label", "post.*")
    )


def fit_engagement_model(examples: DataFrame) -> EngagementModel:
    """Fit the model on labelled rows from `build_post_examples`.

    Categorical features use out-of-fold target encoding. Otherwise, an example's own label would leak
    into its features and the regression would overfit to rare categories.
    """
    examples = _with_fold_and_id(examples, F.pmod(F.xxhash64("id"), F.lit(_NUM_FOLDS)))
    [(global_mean,)] = examples.agg(F.avg("label")).collect()
    out_of_fold_masks = [F.col("fold") != fold for fold in range(_ALL_FOLDS + 1)]
    deviation = F.col("label") - F.lit(global_mean).cast("double")
    effect_by_fold = [
        F.sum(F.when(mask, deviation)) / (F.count_if(mask) + F.col("prior"))
        for mask in out_of_fold_masks
    ]
    effects = materialize(
        _explode_categoricals(examples, "fold", "label")
        .groupBy("trait", "prior")
        .agg(F.array(*effect_by_fold).cast("array<float>").alias("effects"))
        .select("trait", "effects")
    )
    can_broadcast = fits_broadcast(effects)
    if global_mean is None:
        return EngagementModel(effects, can_broadcast, None)
    regression = LinearRegression(regParam=1e-3, standardization=False, solver="normal")
    with cached(
        _build_features(examples, effects, can_broadcast).drop("id")
    ) as features:
        return EngagementModel(
            effects, can_broadcast, regression.fit(_vectorize_features(features))
        )


def backtest_engagement_model(archive: DataFrame, test_days: int = 2) -> DataFrame:
    """Predict posts first ingested in the archive's last `test_days` days, training on the earlier rows."""
    is_recent = (
        F.datediff(archive.agg(F.max("ingest_date")).scalar(), "ingest_date")
        < test_days
    )
    labelled_posts = with_post_facts(archive).filter(F.col("engagement") >= 0)
    train_posts = labelled_posts.filter(~is_recent)
    test_examples = build_post_examples(labelled_posts.filter(is_recent)).join(
        train_posts.select("id").distinct(), "id", "left_anti"
    )
    return fit_engagement_model(build_post_examples(train_posts)).predict(test_examples)


def _with_fold_and_id(examples: DataFrame, fold: Column) -> DataFrame:
    """Add `fold` and a unique `example` id, materializing the result to keep the ids stable."""
    return materialize(
        examples.withColumns({"example": F.monotonically_increasing_id(), "fold": fold})
    )


def _explode_categoricals(examples: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per example and hashed category (`trait`), with its feature's index (`kind`) and `prior`."""
    values = {
        "author": F.array("user_id"),
        "sound": F.array("music_id"),
        "challenge": F.col("challenge_ids"),
        "word": distinct_words("text"),
    }
    feature_structs = [
        F.struct(
            F.lit(index).alias("kind"),
            F.lit(prior).alias("prior"),
            values[feature].alias("values"),
        )
        for index, (feature, prior) in enumerate(CATEGORICAL_PRIORS.items())
    ]
    return (
        examples.select(*keep_cols, F.inline(F.array(*feature_structs)))
        .withColumn("trait", F.explode("values"))
        .select(*keep_cols, "kind", "prior", F.xxhash64("kind", "trait").alias("trait"))
    )


def _build_features(
    examples: DataFrame, effects: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Build features for `_with_fold_and_id` rows: the mean encoding per categorical feature, then numeric features.

    Each example has many categories, so they are shuffled with just its id. Other columns are joined after aggregation.
    """
    categories = _explode_categoricals(examples, "example", "fold").drop("prior")
    num_partitions = num_partitions_for(examples.sparkSession, categories.count())
    effect = F.zeroifnull(F.get("effects", F.col("fold").cast("int"))).alias("effect")
    encoded = lookup_join(
        categories, effects, ["trait"], "left", can_broadcast, num_partitions
    ).select("example", "kind", effect)
    # A shuffle join spreads an example's rows across partitions, so partial aggregation would save nothing.
    partitioned = (
        encoded if can_broadcast else encoded.repartition(num_partitions, "example")
    )
    mean_effects = [
        F.zeroifnull(F.avg(F.when(F.col("kind") == index, F.col("effect")))).alias(
            feature
        )
        for index, feature in enumerate(CATEGORICAL_PRIORS)
    ]
    encoded_examples = examples.join(
        partitioned.groupBy("example").agg(*mean_effects), "example"
    )
    return encoded_examples.select(
        "id",
        "label",
        F.array(*CATEGORICAL_PRIORS, *_NUMERIC_FEATURES).alias("features"),
    )


def _vectorize_features(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector("features"))
