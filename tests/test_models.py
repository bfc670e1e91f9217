"""Model tests: compare with brute force where an exact answer exists, otherwise evaluate on holdout data."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from buzzgauge.models.engagement import backtest_engagement_model
from buzzgauge.models.rhythms import cluster_hourly_profiles
from buzzgauge.models.series import backtest_forecast, find_level_shifts
from buzzgauge.models.similarity import suggest_keywords
from buzzgauge.plans.shared_sql import with_shared_ctes
from tests.building import DAY, day, post
from tests.comparing import rows, run_sql

THEMES = {
    theme: [f"{theme}{n}" for n in range(30)] for theme in ("food", "sport", "storm")
}


def read_daily_series(data_dir: str) -> dict[str, dict[dt.date, int]]:
    series = defaultdict(dict)
    for date, word, count in rows(
        run_sql(with_shared_ctes("FROM stored_days"), data_dir)
    ):
        series[word][date] = count
    return series


def make_themed_posts() -> list[dict]:
    """Generate six days of posts with single-theme captions. The storm theme is rare until the last day."""
    rng = random.Random(11)
    posts = []
    for day_offset in range(6):
        for theme in rng.choices(
            list(THEMES), [4, 4, 6 if day_offset == 5 else 1], k=600
        ):
            posts.append(
                post(
                    str(len(posts)),
                    " ".join(rng.sample(THEMES[theme], 7)),
                    day_offset * DAY,
                )
            )
    return posts


def test_level_shift_detection_finds_steps_and_ignores_ramps_spikes_and_short_series(
    data,
):
    counts = data.series(
        step=[50] * 10 + [200] * 10,
        gone=[50] * 8,
        ramp=range(0, 400, 20),
        spike=[50] * 10 + [900] + [50] * 9,
        flat=[50] * 20,
        zero=[0] * 20,
        short=[None] * 10 + [1] * 5 + [900] * 5,
    )
    actual = rows(
        find_level_shifts(counts), "words", "shift_date", "level_before", "level_after"
    )
    assert actual == [("gone", day(8), 50.0, 0.0), ("step", day(10), 50.0, 200.0)]


def test_forecast_has_no_holdout_leakage_and_is_robust_to_spikes(data):
    history = [100, 100, 100, 100, 100, 160, 160] * 4
    counts = data.series(
        calm=history + [100] * 7,
        wild=history + [9000] * 7,
        spiked=history[:24] + [5000] + history[25:],
        single=[None] * 27 + [3],
        silent=[0],
    )
    forecasts = defaultdict(list)
    for word, _, value in rows(
        backtest_forecast(counts), "words", "date", "forecast_mentions"
    ):
        forecasts[word].append(value)

    assert forecasts["wild"] == forecasts["calm"] == pytest.approx(history[:7], rel=0.1)
    assert forecasts["spiked"] == pytest.approx(history[:7], rel=0.2)
    assert (forecasts["single"], forecasts["silent"]) == ([3.0] * 7, [0.0] * 7)


def test_forecast_uses_full_history_and_weights_recent_weeks_most(data):
    counts = data.series(steady=[100] * 130, grown=[90] * 50 + [100] * 80)
    forecasts = dict(
        rows(
            backtest_forecast(counts).filter(f"date = '{day(129)}'"),
            "words",
            "forecast_mentions",
        )
    )
    assert (
        forecasts["steady"] == pytest.approx(100) and 100.1 < forecasts["grown"] < 103
    )


def compute_normalized_rmse(predictions: list[tuple]) -> float:
    label, prediction = np.array([row[1:] for row in predictions]).T
    return math.sqrt(np.mean((prediction - label) ** 2)) / label.std()


def test_engagement_predictions_do_not_depend_on_holdout_labels(data):
    def predict(holdout_likes: int) -> dict[str, float]:
        train = [
            post(str(n), user=f"u{n % 2}", likes=10 + 990 * (n % 2)) for n in range(40)
        ]
        holdout = [
            post(post_id, user=user, likes=holdout_likes)
            for post_id, user in [("0", "u0"), ("a", "u0"), ("b", "u1")]
        ]
        holdout.append(
            post(
                "c",
                None,
                None,
                user=None,
                music=None,
                challenges=None,
                likes=holdout_likes,
            )
        )
        archive = data.table(
            "post_archive",
            [(day(0), p) for p in train] + [(day(5), p) for p in holdout],
        )
        return dict(rows(backtest_engagement_model(archive), "id", "prediction"))

    predictions = predict(1)
    assert predictions == pytest.approx(predict(10**9))
    assert (
        list(predictions) == ["a", "b", "c"]
        and predictions["a"] < predictions["c"] < predictions["b"]
    )


def test_clustering_handles_fewer_words_than_clusters(data):
    assert rows(
        cluster_hourly_profiles(data.archive(*[post(str(n), "a") for n in range(20)]))
    ) == [("a", 20, 0, 0)]


def test_suggestions_match_keyword_theme(data):
    subscriptions = data.table(
        "keyword_subscriptions",
        [(1, "food0"), (2, "storm3"), (2, "unposted"), (3, None)],
    )
    actual = rows(
        suggest_keywords(data.archive(*make_themed_posts()), subscriptions),
        "keyword",
        "position",
        "suggestion",
    )

    assert [row[:2] for row in actual] == [
        (keyword, n) for keyword in ("food0", "storm3") for n in range(1, 11)
    ]
    assert all(
        word != keyword and word in THEMES[keyword[:-1]] for keyword, _, word in actual
    )
