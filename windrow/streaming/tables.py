"""Parquet tables with exactly-once streaming writes.

Each micro-batch writes to its own directories, named by batch id, and reads only those of earlier batches. Retries
are therefore idempotent: after a restart, a batch sees the same data as before and overwrites its own partial output.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by, to_date

from windrow.functions.columns import ColumnOrName
from windrow.sources import files
from windrow.sources.stores import create_empty_df, write_table


class DailyLog:
    """An append-only table, partitioned by the date of ``ts`` so that a batch reads only the partitions it needs."""

    def __init__(self, spark: SparkSession, path: str, schema: str, ts: ColumnOrName):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day = to_date(ts)

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the partition dates that ``df`` would be written to."""
        return set(df.agg(collect_set(self.day)).first()[0])

    def stored_days(self) -> list[date]:
        """Return the dates of the table's existing partitions."""
        names = files.children(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix("day="))
            for name in names
            if name.startswith("day=")
        ]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, overwriting any left by a previous attempt of the same batch."""
        output_df = df.withColumns({"day": self.day, "batch_id": lit(batch_id)})
        write_table(
            output_df, self.path, ["day", "batch_id"], keep_other_partitions=True
        )

    def read(
        self, before: int | None = None, days: Container[date] | None = None
    ) -> DataFrame:
        """Read rows with their ``batch_id``, optionally limited to batches earlier than ``before`` and to ``days``."""
        df = self._open(
            [
                f"{self.path}/day={day}"
                for day in self.stored_days()
                if days is None or day in days
            ]
        )
        return df if before is None else df.where(col("batch_id") < before)

    def read_batch(self, batch_id: int, days: Iterable[date]) -> DataFrame:
        """Read one batch's rows without listing other batches' directories. ``days`` must cover all of its rows."""
        paths = (
            f"{self.path}/day={day}/batch_id={batch_id}" for day in sorted(set(days))
        )
        return self._open(
            [path for path in paths if files.exists(self.spark, path)]
        ).drop("batch_id")

    def _open(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("day")
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Batches write only changed rows; reads return each key's latest.

    ``ts`` must be determined by the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        ts: ColumnOrName,
    ):
        self.versions = DailyLog(spark, path, schema, ts)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows, replacing any existing row with the same key."""
        self.versions.append(df, batch_id)

    def read(
        self, before: int | None = None, days: Container[date] | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to batches earlier than ``before`` and to ``days``."""
        versions = self.versions.read(before, days)
        columns = [name for name in versions.columns if name != "batch_id"]
        latest_values = (
            max_by(name, "batch_id").alias(name)
            for name in columns
            if name not in self.keys
        )
        return versions.groupBy(*self.keys).agg(*latest_values).select(*columns)


class StateTable:
    """A small table, with a few rows per feed, that each batch rewrites as a full snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the table's full snapshot for this batch."""
        write_table(df, f"{self.path}/{batch_id:012d}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest complete snapshot, optionally limited to batches earlier than ``before``."""
        version_path = files.find_latest_complete_version(self.spark, self.path, before)
        return (
            self.spark.read.schema(self.schema).parquet(version_path)
            if version_path
            else create_empty_df(self.spark, self.schema)
        )

    def next_version(self) -> int:
        """Return the version number after the latest complete one, for tables that are replaced outside a batch."""
        version_path = files.find_latest_complete_version(self.spark, self.path)
        return int(version_path.rpartition("/")[2]) + 1 if version_path else 0
