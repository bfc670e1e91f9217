"""Check that each query with DuckDB reference SQL returns the same results and has a scalable physical plan."""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from buzzgauge.cli import discover_queries
from tests.comparing import assert_results_equal, get_physical_plan, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: vars(sys.modules[query.__module__]).get(f"{name.upper()}_SQL")
    for name, query in QUERIES.items()
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def stored_plans(spark) -> Iterator[list[str]]:
    """Capture the physical plan of every intermediate DataFrame written or checkpointed by any thread."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def recording_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **options)

    def recording_checkpoint(df, *args):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df, *args)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
        monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
        yield plans


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir, stored_plans) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently in one session, since each uses only one core on tables this small."""

    def run_query(name: str) -> tuple:
        result = QUERIES[name](spark, odd_dir)
        return result, result.toArrow()

    selected_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if statement]
)
def test_query_matches_reference_sql(runs, stored_plans, odd_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], odd_dir)
    result, actual = runs[name].result()
    plans = [
        get_physical_plan(result),
        *(stored_plans.pop() for _ in range(len(stored_plans))),
    ]

    assert expected.num_rows > 0
    assert_results_equal(actual, expected)
    assert not [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ]
