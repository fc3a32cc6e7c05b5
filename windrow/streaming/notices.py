"""Append-only notification jobs built on Spark's watermarks and state store.

The other streaming jobs update their tables when late data arrives. A sent alert cannot be revised, so these jobs
wait for a fixed grace period, emit each notification once and then evict its state. Rows that arrive after that affect
no notification: a replay diverts them to a separate table, and a live query counts them in its ``progress`` table.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, session_window, window
from pyspark.sql.streaming import StreamingQuery

from windrow.config.feeds import STALENESS_THRESHOLD_SECONDS
from windrow.functions.columns import aliased_columns
from windrow.functions.log_text import mentions
from windrow.functions.times import MINUTE, from_instant, seconds, to_instant
from windrow.operators.logs import RATE_WINDOW_MINUTES, stream_labels
from windrow.sources.tables import LOG_LINES, STATION_OBS
from windrow.streaming.inbox import BATCH_BYTES, Inbox
from windrow.streaming.jobs import StreamingJob
from windrow.streaming.progress import ProgressLog
from windrow.streaming.tables import DailyLog
from windrow.workspace import resolve_output_root


def stream_log_error_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Emit each deployment's error rate over five-minute windows that slide by one minute, as each window closes."""
    root = resolve_output_root(spark, output_dir, "stream_log_error_rates")
    return LogErrorRates(spark, root, state_partitions).replay(data_dir, batch_bytes)


def stream_station_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Emit one notification when a station has not reported for over two hours, without waiting for it to recover."""
    root = resolve_output_root(spark, output_dir, "stream_station_outages")
    return StationOutages(spark, root, state_partitions).replay(data_dir, batch_bytes)


class WatermarkedJob(StreamingJob):
    """Base class for jobs that use Spark's state store. Per-batch query metrics are recorded in ``progress``.

    ``state_partitions`` cannot change after the first start, and defaults to the session's shuffle partition count.
    """

    grace_seconds = 0

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        state_partitions: int | None = None,
        grace_seconds: int | None = None,
    ):
        super().__init__(spark, root)
        self.state_partitions = state_partitions
        self.grace_seconds = (
            self.grace_seconds if grace_seconds is None else grace_seconds
        )
        self.progress = ProgressLog(spark, f"{root}/progress")

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch's output, overwriting any left by a previous attempt of the same batch."""

    def settings(self) -> dict[str, str]:
        return (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )

    def earliest_after(self, latest_ts: datetime) -> datetime:
        return min(
            latest_ts - timedelta(seconds=self.grace_seconds) + timedelta.resolution,
            latest_ts,
        )

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        self.progress.query = super().start(stream, **trigger)
        return self.progress.query

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.progress.catch_up()
        self.write(batch, batch_id)

    def drain(self, directory: str, files_per_batch: int | None = None) -> None:
        try:
            super().drain(directory, files_per_batch)
        finally:
            self.progress.catch_up()

    def set_aside(self) -> DataFrame:
        """Return the late rows that a replay found in the source table after the job had passed their event time."""
        return Inbox(self.spark, self.source, self.root).set_aside()


class NotificationJob(WatermarkedJob):
    """Base class for jobs that emit finalized rows and append them to the ``notices`` table."""

    schema: ClassVar[str]
    notice_ts: ClassVar[str]

    @property
    def notices(self) -> DailyLog:
        return DailyLog(self.spark, f"{self.root}/notices", self.schema, self.notice_ts)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.notices.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.notices.read().drop("batch_id")


class LogErrorRates(NotificationJob):
    """Computes error rates over sliding windows of deduplicated log lines."""

    source = LOG_LINES
    ordered_by = "ts"
    schema = "project string, window_start timestamp_ntz, n_errors bigint, rate double"
    notice_ts = "window_start"
    grace_seconds = 10 * MINUTE

    def prepare(self, stream: DataFrame) -> DataFrame:
        # All lines advance the watermark, so windows also close during periods without errors.
        lines = stream.select(
            "line_id",
            *stream_labels("project"),
            *aliased_columns(instant=to_instant("ts"), is_error=mentions(["error"])),
        ).withWatermark("instant", f"{self.grace_seconds} seconds")
        error_counts = (
            lines.dropDuplicates(["line_id", "instant"])
            .groupBy(
                "project",
                window("instant", f"{RATE_WINDOW_MINUTES} minutes", "1 minute"),
            )
            .agg(count_if("is_error").alias("n_errors"))
        )
        window_start = from_instant("window.start").alias("window_start")
        rate = (col("n_errors") / (RATE_WINDOW_MINUTES * MINUTE)).alias("rate")
        return error_counts.where("n_errors > 0").select(
            "project", window_start, "n_errors", rate
        )


class StationOutages(NotificationJob):
    """Detects outages with session windows over each station's reports. An outage starts when a session closes.

    Sessions use arrival time, so any report counts as a heartbeat, even if it is old or the station's clock runs ahead.
    """

    source = STATION_OBS
    ordered_by = "received_at"
    schema = "station string, last_received timestamp_ntz, missing_since timestamp_ntz"
    notice_ts = "missing_since"
    grace_seconds = 10 * MINUTE

    def settings(self) -> dict[str, str]:
        """Also merge sessions before the shuffle, since a single task holds the state of a high-volume station."""
        return {
            **super().settings(),
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        gap_seconds = STALENESS_THRESHOLD_SECONDS["asos"]
        return (
            stream.select(
                "station", "received_at", to_instant("received_at").alias("instant")
            )
            .withWatermark("instant", f"{self.grace_seconds} seconds")
            .groupBy("station", session_window("instant", f"{gap_seconds} seconds"))
            .agg(F.max("received_at").alias("last_received"))
            .select(
                "station",
                "last_received",
                (col("last_received") + seconds(gap_seconds)).alias("missing_since"),
            )
        )
