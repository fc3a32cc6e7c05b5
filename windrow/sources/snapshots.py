"""Versioned JSON snapshots of a state table. Completed snapshots are immutable."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, split

from windrow.functions.times import time_literal
from windrow.sources import files
from windrow.sources.stores import create_empty_df

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def load_snapshots(
    spark: SparkSession, snapshot_dir: str, schema: str, count: int = 1
) -> DataFrame:
    """Read the latest ``count`` complete snapshots, adding a ``snapshot_no`` column. Corrupt snapshots fail the read."""
    version_paths = reversed(files.list_versions(spark, snapshot_dir).values())
    latest_paths = list(
        islice(
            (path for path in version_paths if files.is_complete(spark, path)), count
        )
    )
    if not latest_paths:
        return create_empty_df(spark, f"{schema}, snapshot_no bigint")
    snapshots_df = (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(latest_paths)
    )
    return snapshots_df.withColumn(
        "snapshot_no", element_at(split("_metadata.file_path", "/"), -2).cast("long")
    )


def next_snapshot_number(spark: SparkSession, snapshot_dir: str) -> int:
    """Return the version number for the next snapshot."""
    return max(files.list_versions(spark, snapshot_dir), default=0) + 1


def save_snapshot(state_df: DataFrame, snapshot_dir: str) -> None:
    """Write a new snapshot, adding the current UTC time to every row as ``saved_at``."""
    snapshot_no = next_snapshot_number(state_df.sparkSession, snapshot_dir)
    snapshot_df = state_df.withColumn(
        "saved_at", time_literal(datetime.now(UTC).replace(tzinfo=None))
    )
    snapshot_df.write.options(ignoreNullFields="false", **_JSON_OPTIONS).json(
        f"{snapshot_dir}/{snapshot_no:010d}"
    )
