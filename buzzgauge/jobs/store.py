"""Sync the daily tables and baselines to a relational database."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.jobs.daily import LOADED_MEASURES, days_or_yesterday, run_nightly
from buzzgauge.operators.baselines import baseline_changes
from buzzgauge.session import checkpoint_dataframe, materialize
from buzzgauge.sources.database import Database
from buzzgauge.sources.lake import Lake, get_distinct_dates
from buzzgauge.sources.tables import BASELINE_CHANGES, BASELINES, LOADED_WORD_COUNTS


def sync_baselines(
    archive: DataFrame,
    lake: Lake,
    days: Sequence[dt.date] | None = None,
    earlier_counts: DataFrame | None = None,
    database: Database | None = None,
) -> None:
    """Run the nightly job for `days`, record each load's baseline changes, and sync them to `database` if given.

    Late posts update the baselines of earlier dates, which are synced too. The sync always writes current values,
    so replaying an old load is idempotent and cannot revert a later one.
    """
    days = days_or_yesterday(days)
    run_nightly(archive, lake, days, earlier_counts)
    contributions = lake.read(LOADED_WORD_COUNTS)
    if earlier_counts is not None:
        contributions = contributions.unionByName(
            earlier_counts.select("date", "words", "total_mentions"),
            allowMissingColumns=True,
        )
    changes = baseline_changes(contributions, days)
    if database is not None:
        changes = materialize(changes)
        sync_baselines_to_database(
            lake,
            database,
            get_distinct_dates(
                changes.unionByName(lake.read(BASELINE_CHANGES, days)), "date"
            ),
        )
    lake.replace(BASELINE_CHANGES, changes, owned={"ingest_date": days})


def sync_baselines_to_database(
    lake: Lake, database: Database, dates: Sequence[dt.date]
) -> None:
    """Mirror the lake's baselines for `dates` to the database, with one row per date and word."""
    database.mirror(
        lake.read(BASELINES, dates), BASELINES.name, F.col("date").isin(list(dates))
    )


def copy_to_database(
    lake: Lake, database: Database, days: Sequence[dt.date] | None = None
) -> None:
    """Copy loaded days (default: yesterday) and all affected baselines to database tables of the same names.

    Only missing rows are written, so a failed copy is safe to retry. Baselines are updated in place, but the daily
    tables are append-only: raises `RuntimeError` if previously copied rows have since changed in the lake.
    """
    days = days_or_yesterday(days)
    for table in LOADED_MEASURES:
        source_rows = lake.read(table, days)
        database.append(source_rows.limit(0), table.name)
        target_rows = checkpoint_dataframe(
            database.scan(lake.spark, table.name).filter(
                F.col("ingest_date").isin(days)
            )
        )
        if not target_rows.exceptAll(source_rows).isEmpty():
            raise RuntimeError(
                f"{table.name} holds an older version of these days; delete it there and copy again."
            )
        database.append(source_rows.exceptAll(target_rows), table.name)
    first_affected_date = min(
        [*days, *get_distinct_dates(lake.read(LOADED_WORD_COUNTS, days), "date")],
        default=dt.date.max,
    )
    sync_baselines_to_database(
        lake,
        database,
        [date for date in lake.days(BASELINES) if date >= first_affected_date],
    )
