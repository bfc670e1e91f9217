"""Tests for shuffles when repartitioning the archive by event date."""

from buzzgauge.jobs.archive import repartition_by_event_date
from tests.building import DAY, day, post
from tests.comparing import get_physical_plan, rows


def test_shuffles_full_posts_once(data, lake, monkeypatch):
    plans, original_overwrite = [], lake._overwrite

    def capture_plan_and_overwrite(table, posts_df):
        plans.append(get_physical_plan(posts_df))
        original_overwrite(table, posts_df)

    monkeypatch.setattr(lake, "_overwrite", capture_plan_and_overwrite)
    # These posts are not duplicates, but their hashes collide because the hash function skips nulls.
    colliding_posts = [post("x", None, shares=None), post(None, "x", shares=None)]
    archive_df = data.archive(None, None, *[post("1", "a", DAY)] * 3, *colliding_posts)
    report = rows(
        repartition_by_event_date(archive_df, lake), "date", "rows_read", "rows_kept"
    )

    assert report == [(None, 2, 1), (day(0), 2, 2), (day(1), 3, 1)]
    assert [plan.count(") Exchange") for plan in plans] == [1]
