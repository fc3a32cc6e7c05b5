"""Run every job on sample, edge-case and empty tables, check its physical plan and compare it to its reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests import awkward
from tests.builders import DataFolder
from tests.comparing import assert_matches_sql
from windrow import registry
from windrow.session import overriding

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_no_forbidden_operators(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_writes() -> Iterator[None]:
    """Check the physical plan of every Parquet write, since a job's result may only scan a table it has written."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_no_forbidden_operators(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def check(spark, name: str, data_dir: str) -> None:
    result = registry.jobs()[name](spark, data_dir)
    assert_no_forbidden_operators(result)
    if registry.has_sql(name):
        assert_matches_sql(result, name, data_dir)
    else:
        result.toArrow()


@pytest.fixture(scope="module")
def checks(
    request, spark, sample_data, tmp_path_factory, checked_writes
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks in a thread pool, in a time zone with a DST transition inside the edge-case data."""
    empty, edge_cases = (
        DataFolder(spark, tmp_path_factory.mktemp(name))
        for name in ("empty", "awkward")
    )
    awkward.write_edge_case_tables(edge_cases)
    data_dirs = {
        "sample": str(sample_data / "sf0.001"),
        "awkward": edge_cases.path,
        "empty": empty.path,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with overriding(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                check, spark, case["name"], data_dirs[case["tables"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", registry.jobs())
def test_job(checks, name, tables):
    checks[name, tables].result()
