"""Tests for the engagement model's shuffles when its effects table is too large to broadcast."""

import re

from buzzgauge.models.engagement import backtest_engagement_model
from buzzgauge.operators.lookups import BROADCAST_LIMIT_SETTING
from buzzgauge.session import session_settings
from tests.building import day, post
from tests.comparing import assert_results_equal, get_physical_plan


def test_feature_shuffles_exclude_other_post_columns(spark, data, no_broadcasts):
    posts = [
        post(str(n), f"a w{n % 7}", user=f"u{n % 3}", likes=n * n) for n in range(60)
    ]
    posts.append(post("bare", None, None, user=None, music=None, challenges=None))
    archive_df = data.table(
        "post_archive", [(day(5 - n % 6), value) for n, value in enumerate(posts)]
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        broadcast_result = backtest_engagement_model(archive_df).toArrow()

    predictions_df = backtest_engagement_model(archive_df)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(predictions_df)
    )
    feature_shuffle_inputs = [
        columns for columns in shuffle_inputs if "kind#" in columns
    ]
    assert feature_shuffle_inputs and not any(
        "label#" in columns for columns in feature_shuffle_inputs
    )
    assert_results_equal(predictions_df, broadcast_result)
