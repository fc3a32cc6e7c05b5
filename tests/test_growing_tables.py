"""Test every registered streaming job as its input tables grow from one file to four, with one run interrupted."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.builders import ALL_TABLES, DataFolder
from tests.comparing import assert_matches_sql
from windrow import registry
from windrow.streaming.jobs import StreamingJob

STREAM_JOB_NAMES = [name for name in registry.jobs() if name.startswith("stream_")]
# Emitted notifications are never updated, so these jobs get their files in time order. Other jobs accept any order.
SORT_COLUMNS_BY_JOB = {
    "stream_log_error_rates": ["ts"],
    "stream_station_outages": ["received_at"],
    "stream_feed_escalations": ["ts"],
    "stream_file_announcements": ["fetched_at", "file_id"],
    "stream_delivery_audit": ["received_at"],
    "stream_gauge_radar_check": ["valid_ts", "scan_ts"],
}


def split_into_quarters(table: pa.Table, name: str) -> list[pa.Table]:
    sort_keys = [
        (column, "ascending")
        for column in SORT_COLUMNS_BY_JOB.get(name, [])
        if column in table.column_names
    ]
    table = table.sort_by(sort_keys) if sort_keys else table
    offsets = [table.num_rows * i // 4 for i in range(4)]
    if sort_keys and name == "stream_delivery_audit":
        days = table["received_at"].to_numpy().astype("datetime64[D]")
        offsets = np.unique(days, return_index=True)[1][:4].tolist()
    return [
        table[start:end] for start, end in pairwise([*offsets, *[table.num_rows] * 4])
    ]


def check_growth(
    spark, name: str, whole: str, folder: Path, stopping: set[str]
) -> None:
    def write_parts(*part_indices: int) -> None:
        for table in ALL_TABLES:
            parts = split_into_quarters(pq.read_table(table.path(whole)), name)
            Path(table.path(folder)).mkdir(exist_ok=True)
            for index in part_indices:
                pq.write_table(parts[index], f"{table.path(folder)}/{index}.parquet")

    job = registry.jobs()[name]
    out = str(folder / "out")
    partial_options = (
        {"is_complete": False} if name == "stream_gauge_radar_check" else {}
    )
    write_parts(0)
    job(
        spark,
        str(folder),
        out,
        **partial_options,
        **({"state_partitions": 2} if name in SORT_COLUMNS_BY_JOB else {}),
    )
    write_parts(1)
    stopping.add(out)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(spark, str(folder), out, **partial_options)
    stopping.remove(out)
    write_parts(2, 3)
    assert_matches_sql(job(spark, str(folder), out), name, whole)


@pytest.fixture(scope="module")
def stopping() -> Iterator[set[str]]:
    """Yield the set of output directories whose jobs fail after writing their second batch, before it is committed."""
    output_dirs = set()
    batch_counts = Counter()
    original_start = StreamingJob.start

    def start_with_failure(job: StreamingJob, *args, **kwargs):
        def write_and_interrupt(batch_df, batch_id):
            type(job).apply(job, batch_df, batch_id)
            batch_counts[job.root] += 1
            if batch_counts[job.root] == 2:
                raise InterruptedError

        if job.root.startswith(tuple(output_dirs)):
            job.apply = write_and_interrupt
        return original_start(job, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamingJob, "start", start_with_failure)
        yield output_dirs


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory, stopping) -> Iterator[dict[str, Future]]:
    """Run the selected checks in a thread pool and yield their futures, keyed by job name."""
    full_data = DataFolder(spark, tmp_path_factory.mktemp("awkward"))
    awkward.write_edge_case_tables(full_data, seed=2)
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        folders = {name: tmp_path_factory.mktemp(name) for name in names}
        yield {
            name: pool.submit(
                check_growth, spark, name, full_data.path, folders[name], stopping
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAM_JOB_NAMES)
def test_resumed_job_matches_full_recompute(checks, name):
    checks[name].result()
