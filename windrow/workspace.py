"""Utilities for shared storage of job output and intermediate tables, and for running Spark actions concurrently."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, lit

T = TypeVar("T")

BROADCAST_ROWS = 100_000
# Target maximum per task: this many rows can be grouped and sorted in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000
# Target minimum per task: fewer rows do not justify the task overhead.
LEAST_ROWS_PER_TASK = 20_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="windrow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Generate a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/windrow/{name}-{uuid.uuid4().hex}"


def resolve_output_root(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return the root directory for a job's tables: ``output_dir`` if provided, otherwise a new scratch path."""
    return str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, job)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so it is computed once and survives executor loss."""
    path = new_scratch_path(rows.sparkSession, "scratch")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows matching ``condition`` in a single pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(condition).alias("matches"))
    )
    return materialized_df, observation.get["matches"]


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow DataFrame if it has at most ``limit`` rows; otherwise return it unchanged for a shuffle join.

    Spark estimates an aggregate's size from its input, so it would shuffle the other side of the join before
    detecting that the aggregate is small enough to broadcast.
    """
    arrow_table = rows.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def estimate_num_tasks(rows: DataFrame, expansion_factor: Column | int = 1) -> int:
    """Estimate the number of tasks needed to stay within ``ROWS_PER_TASK``. Triggers a Spark action.

    ``expansion_factor`` is the number of output rows per input row. Spark sizes tasks by compressed shuffle bytes,
    which are a poor predictor of data size after decompression and expansion.
    The task count is rounded up to keep all cores busy.
    """
    total_rows = rows.agg(F.sum(lit(expansion_factor))).first()[0] or 0
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(total_rows / ROWS_PER_TASK)
    return max(
        min(
            math.ceil(min_tasks / num_cores) * num_cores,
            math.ceil(total_rows / LEAST_ROWS_PER_TASK),
        ),
        min_tasks,
        1,
    )


def run_concurrently(*steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all to finish, then raise the first failure, if any."""
    with_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(with_session(step)) for step in steps]
    return [future.result() for future in futures]
