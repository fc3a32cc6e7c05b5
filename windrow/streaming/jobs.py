"""Base classes for streaming jobs: query startup, archive replay, deduplication and incremental aggregation.

Reports can arrive days late and be redelivered, so a watermark would drop rows, while a state store without
one would grow unbounded. The jobs keep their state in date-partitioned tables instead. Each batch reads only
the partitions it affects, and results are exact regardless of how late data arrives.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from windrow.functions.times import time_literal
from windrow.session import overriding
from windrow.sources.tables import Table
from windrow.streaming.inbox import BATCH_BYTES, Inbox
from windrow.streaming.tables import DailyLog, KeyedTable


class BatchTimeRange(NamedTuple):
    """The minimum and maximum timestamps of a batch's records, and the distinct dates they fall on."""

    first: datetime
    last: datetime
    days: frozenset[date]

    def holds(self, ts_col: str) -> Column:
        return col(ts_col).between(time_literal(self.first), time_literal(self.last))

    def reaching_back(self, lookback: timedelta) -> BatchTimeRange:
        """Return this range extended backward by ``lookback``, which must be at most one day."""
        previous_days = {day - timedelta(days=1) for day in self.days if lookback}
        return BatchTimeRange(
            self.first - lookback, self.last, self.days | previous_days
        )


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under one root directory."""

    source: ClassVar[Table]
    # Timestamp column by which batches must be ordered, if the job requires ordered input.
    ordered_by: ClassVar[str | None] = None
    # Time span of each input batch on that column. If None, it is derived from the data size.
    delivery_seconds: ClassVar[int | None] = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows and columns that ``apply`` needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's result table."""

    def settings(self) -> dict[str, str]:
        """Return Spark configuration overrides that apply only to this job's query."""
        return {}

    def earliest_after(self, latest_ts: datetime) -> datetime:
        """Return the earliest timestamp an ordered replay still accepts after processing data up to ``latest_ts``."""
        return datetime.min

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one. The default trigger is ``availableNow``."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.apply)
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        with overriding(stream_df.sparkSession, self.settings()):
            return writer.trigger(**(trigger_options or {"availableNow": True})).start()

    def drain(self, path: str, files_per_batch: int | None = None) -> None:
        """Process all new Parquet files in a directory or glob in place, and wait for the query to finish."""
        self.start(
            self.source.stream(self.spark, path, files_per_batch)
        ).awaitTermination()

    def replay(self, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Replay new data from the archived input table in several micro-batches, and return the result.

        Files may be added or rewritten between runs, including after an interrupted run.
        """
        inbox = Inbox(self.spark, self.source, self.root, batch_bytes)
        if self.ordered_by:
            self._replay_in_order(inbox, data_dir)
        else:
            self.drain(*inbox.offer(data_dir))
        return self.result()

    def _replay_in_order(self, inbox: Inbox, data_dir: str) -> None:
        if latest_ts := inbox.newest():
            # An interrupted run may have left a published segment unread, or a watermark that no batch has applied.
            inbox.publish_nothing()
            self.drain(inbox.glob)
        inbox.cut(
            data_dir,
            self.ordered_by,
            latest_ts and self.earliest_after(latest_ts),
            self.delivery_seconds,
        )
        for segment in inbox.waiting():
            inbox.publish(segment)
            self.drain(inbox.glob)


class DeduplicatingJob(StreamingJob):
    """A job that deduplicates its input across batches, storing the unique records in the ``records`` table."""

    # Deduplication key of the prepared rows, and a timestamp column that is identical across duplicates.
    identity: ClassVar[Sequence[str]]
    record_ts: ClassVar[str]

    @abstractmethod
    def take(
        self, records_df: DataFrame, time_range: BatchTimeRange, batch_id: int
    ) -> None:
        """Update the job's tables with new, deduplicated records, all of which fall within ``time_range``."""

    def records_like(self, batch_df: DataFrame) -> DailyLog:
        """Return the table of all records seen so far, using the schema of ``batch_df``."""
        return DailyLog(
            self.spark, f"{self.root}/records", batch_df.schema.toDDL(), self.record_ts
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_table = self.records_like(batch_df)
        min_ts, max_ts, days = batch_df.agg(
            F.min(self.record_ts), F.max(self.record_ts), collect_set(records_table.day)
        ).first()
        if not days:
            return
        time_range = BatchTimeRange(min_ts, max_ts, frozenset(days))
        dedup_keys = list(self.identity)
        existing_df = records_table.read(batch_id, time_range.days).where(
            time_range.holds(self.record_ts)
        )
        # Force a sort-merge join: IDs compress so well that their on-disk size could mislead Spark into broadcasting them.
        records_table.append(
            batch_df.dropDuplicates(dedup_keys).join(
                existing_df.hint("merge"), dedup_keys, "left_anti"
            ),
            batch_id,
        )
        self.take(
            records_table.read_batch(batch_id, time_range.days), time_range, batch_id
        )


class IncrementalAggregationJob(DeduplicatingJob):
    """A job that merges each batch into a table of per-key aggregates (sums, minima and maxima)."""

    table_name: ClassVar[str]
    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    # Timestamp key column used for date partitioning, and the most it can precede the timestamps of a row's records.
    key_ts: ClassVar[str]
    key_lead: ClassVar[timedelta] = timedelta(0)
    merge: ClassVar[Mapping[str, Callable[[str], Column]]]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.totals = KeyedTable(
            spark, f"{root}/{self.table_name}", self.schema, self.keys, self.key_ts
        )

    @abstractmethod
    def contributions(self, records_df: DataFrame) -> DataFrame:
        """Map records to aggregation inputs: rows with the key columns and the columns in ``merge``."""

    def derived(self) -> Mapping[str, Column]:
        """Return expressions for the columns derived from the merged aggregates."""
        return {}

    def take(
        self, records_df: DataFrame, time_range: BatchTimeRange, batch_id: int
    ) -> None:
        columns = [*self.keys, *self.merge]
        affected_range = time_range.reaching_back(self.key_lead)
        existing_df = self.totals.read(batch_id, affected_range.days).where(
            affected_range.holds(self.key_ts)
        )
        updates_df = (
            self.contributions(records_df)
            .select(*columns, lit(True).alias("_changed"))
            .unionByName(existing_df.select(*columns), allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                F.max("_changed").alias("_changed"),
                *(agg_func(name).alias(name) for name, agg_func in self.merge.items()),
            )
            .where("_changed")
        )
        self.totals.upsert(
            updates_df.withColumns(dict(self.derived())).select(*existing_df.columns),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.read()
