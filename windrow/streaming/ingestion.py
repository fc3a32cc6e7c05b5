"""Streaming jobs that monitor ingestion progress and health."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    col,
    desc,
    isnotnull,
    lead,
    row_number,
    struct,
    to_date,
    when,
    window,
)

from windrow.config.feeds import STALENESS_THRESHOLD_SECONDS
from windrow.functions.columns import lookup, aliased_columns, fill_null
from windrow.functions.cycles import model_attribute
from windrow.functions.times import seconds
from windrow.operators import catalog, health, runs
from windrow.sources.tables import FILE_LISTING, INGEST_EVENTS
from windrow.streaming.inbox import BATCH_BYTES
from windrow.streaming.jobs import (
    StreamingJob,
    DeduplicatingJob,
    IncrementalAggregationJob,
    BatchTimeRange,
)
from windrow.streaming.tables import DailyLog, StateTable
from windrow.workspace import materialize, resolve_output_root, run_concurrently

# Failure rates above which a window is assigned each severity level.
CRITICAL_FAILURE_RATE = 0.5
WARNING_FAILURE_RATE = 0.1


def stream_cycle_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track when each forecast cycle is complete, based on repeated file listings of the mirrors."""
    root = resolve_output_root(spark, output_dir, "stream_cycle_progress")
    return CycleProgress(spark, root).replay(data_dir, batch_bytes)


def stream_failure_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track each source's failure rate over five-minute windows that slide every 30 seconds."""
    root = resolve_output_root(spark, output_dir, "stream_failure_share")
    return FailureRates(spark, root).replay(data_dir, batch_bytes)


def stream_monitor_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each feed's health status as ingestion attempts arrive, and raise alerts on consecutive failures."""
    root = resolve_output_root(spark, output_dir, "stream_monitor_state")
    return FeedHealthMonitor(spark, root).replay(data_dir, batch_bytes)


def stream_feed_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Detect when a source goes over twice its expected interval without a success, and when it recovers."""
    root = resolve_output_root(spark, output_dir, "stream_feed_silences")
    return FeedGaps(spark, root).replay(data_dir, batch_bytes)


class CycleProgress(IncrementalAggregationJob):
    """Maintains the file count and total bytes per bucket and forecast cycle in the ``cycles`` table."""

    source = FILE_LISTING
    identity = ("bucket", "source", "cycle_ts", "fhr")
    record_ts = "cycle_ts"
    table_name = "cycles"
    schema = (
        "bucket string, source string, cycle_ts timestamp_ntz, n_files bigint, total_bytes bigint, "
        "is_complete boolean, completed_at timestamp_ntz, modified_at timestamp_ntz"
    )
    keys = ("bucket", "source", "cycle_ts")
    key_ts = "cycle_ts"
    merge = {"n_files": F.sum, "total_bytes": F.sum, "modified_at": F.max}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        model_files_df = catalog.get_model_files(stream_df, "size_bytes", "modified_at")
        return model_files_df.where(
            col("fhr") <= model_attribute("source", "last_hour")
        )

    def contributions(self, records_df: DataFrame) -> DataFrame:
        return records_df.select(
            "*", *aliased_columns(n_files=1, total_bytes=fill_null("size_bytes", 0))
        )

    def derived(self) -> Mapping[str, Column]:
        is_complete = col("n_files") == model_attribute("source", "last_hour") + 1
        return {
            "is_complete": is_complete,
            "completed_at": when(is_complete, col("modified_at")),
        }

    def result(self) -> DataFrame:
        return super().result().drop("modified_at")


class FailureRates(IncrementalAggregationJob):
    """Maintains attempt and failure counts per source and sliding window in the ``windows`` table."""

    source = INGEST_EVENTS
    identity = INGEST_EVENTS.identity
    record_ts = "ts"
    table_name = "windows"
    schema = (
        "source string, window_start timestamp_ntz, n_events bigint, n_failures bigint, "
        "failure_share double, level string"
    )
    keys = ("source", "window_start")
    key_ts = "window_start"
    key_lead = timedelta(minutes=5)
    merge = {"n_events": F.sum, "n_failures": F.sum}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("event_id", "source", "ts", "success")

    def contributions(self, records_df: DataFrame) -> DataFrame:
        window_start = window("ts", "5 minutes", "30 seconds")["start"]
        failure_flag = (~col("success")).cast("long")
        return records_df.select(
            "source",
            *aliased_columns(
                window_start=window_start, n_events=1, n_failures=failure_flag
            ),
        )

    def derived(self) -> Mapping[str, Column]:
        failure_rate = col("n_failures") / col("n_events")
        level = (
            when(failure_rate > CRITICAL_FAILURE_RATE, "critical")
            .when(failure_rate > WARNING_FAILURE_RATE, "warning")
            .otherwise("ok")
        )
        return {"failure_share": failure_rate, "level": level}


class FeedHealthMonitor(DeduplicatingJob):
    """Maintains each feed's health in ``status`` and appends every alert to ``alerts``.

    Consecutive failure counts depend on event order, so ``status`` retains each feed's last snapshot for each of its
    recent days. A late attempt invalidates later snapshots, and the feed's status is recomputed from the preceding
    snapshot, or from the start of its history. Alerts are never retracted.
    """

    source = INGEST_EVENTS
    ordered_by = "ts"
    identity = INGEST_EVENTS.identity
    record_ts = "ts"
    keys = ["source", "feed"]
    remembered_days = 14

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        key_schema = "source string, feed string"
        self.status = StateTable(
            spark,
            f"{root}/status",
            f"{key_schema}, {health.STATUS_SCHEMA}, n_alerts bigint",
        )
        alert_schema = (
            f"event_id bigint, {key_schema}, ts timestamp_ntz, consecutive_failures bigint, newly_firing boolean, "
            "last_error string, last_success timestamp_ntz, message string"
        )
        self.alerts = DailyLog(spark, f"{root}/alerts", alert_schema, "ts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "event_id",
            "source",
            fill_null("feed", "").alias("feed"),
            *health.ATTEMPT_COLUMNS,
        )

    def take(
        self, records_df: DataFrame, time_range: BatchTimeRange, batch_id: int
    ) -> None:
        keys = self.keys
        affected_feeds_df = records_df.groupBy(*keys).agg(
            F.min(struct(*health.ORDER_COLUMNS)).alias("earliest")
        )
        snapshots_df = self.status.read(batch_id).join(affected_feeds_df, keys, "left")
        valid_df = snapshots_df.where(health.status_precedes("earliest"))
        prior_status_df = health.get_latest_status(
            valid_df.where(isnotnull("earliest")).drop("earliest"), keys
        )

        records_table = self.records_like(records_df)
        first_day = self._first_day_to_fold(snapshots_df, time_range)
        days = [day for day in records_table.stored_days() if day >= first_day]
        history_df = records_table.read(batch_id + 1, days).join(
            affected_feeds_df, keys, "left_semi"
        )
        attempts_df = health.filter_new_attempts(prior_status_df, history_df, keys)
        alerts_df = materialize(
            health.build_failure_alerts(attempts_df, keys, status=prior_status_df)
        )
        partial_counts_df = alerts_df.select(
            *keys, *aliased_columns(n_alerts=1)
        ).unionByName(prior_status_df.select(*keys, "n_alerts"))
        alert_counts_df = partial_counts_df.groupBy(*keys).agg(
            F.sum("n_alerts").alias("n_alerts")
        )
        new_status_df = (
            health.update_status(prior_status_df, attempts_df, keys)
            .join(alert_counts_df, keys, "left")
            .fillna({"n_alerts": 0})
        )
        new_alerts_df = alerts_df.join(
            self.alerts.read(batch_id, days), "event_id", "left_anti"
        )
        run_concurrently(
            lambda: self.alerts.append(new_alerts_df, batch_id),
            lambda: self.status.replace(
                self._last_of_recent_days(
                    valid_df.drop("earliest").unionByName(new_status_df)
                ),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return health.get_latest_status(self.status.read(), self.keys).select(
            *(
                "source",
                "feed",
                "total_ingestions",
                "total_failures",
                "last_success",
                "last_failure",
            ),
            *(
                "avg_latency_seconds",
                "consecutive_failures",
                "n_alerts",
                "recent_errors",
            ),
        )

    def _first_day_to_fold(
        self, snapshots_df: DataFrame, time_range: BatchTimeRange
    ) -> date:
        is_valid = health.status_precedes("earliest")
        feeds_df = snapshots_df.groupBy(*self.keys).agg(
            *aliased_columns(
                is_late=~bool_and(is_valid),
                resumes_on=F.max(when(is_valid, to_date("ts"))),
            )
        )
        earliest_late_feed = (
            feeds_df.where("is_late").orderBy(asc_nulls_first("resumes_on")).first()
        )
        return (
            time_range.first.date()
            if earliest_late_feed is None
            else min(earliest_late_feed.resumes_on or date.min, time_range.first.date())
        )

    def _last_of_recent_days(self, snapshots_df: DataFrame) -> DataFrame:
        daily_df = health.get_latest_status(
            snapshots_df.withColumn("day", to_date("ts")), [*self.keys, "day"]
        )
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("day"))
        )
        return (
            daily_df.withColumn("age", recency_rank)
            .where(col("age") <= self.remembered_days)
            .drop("day", "age")
        )


class FeedGaps(StreamingJob):
    """Maintains each source's success sessions (``spells``), its gaps (``silences``) and the event-time ``clock``.

    An event from any source advances the clock, so a gap is reported even while its own source is still idle.
    """

    source = INGEST_EVENTS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        session_schema = "source string, first_ts timestamp_ntz, last_ts timestamp_ntz"
        gap_schema = "source string, last_success timestamp_ntz, missing_since timestamp_ntz, recovered_at timestamp_ntz"
        self.spells = StateTable(spark, f"{root}/spells", session_schema)
        self.clock = StateTable(spark, f"{root}/clock", "ts timestamp_ntz")
        self.silences = StateTable(spark, f"{root}/silences", gap_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("source", "ts", "success")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        max_gap_seconds = lookup("source", STALENESS_THRESHOLD_SECONDS)
        new_sessions_df = runs.short_spells(
            batch_df.where(col("success") & max_gap_seconds.isNotNull()),
            ["source"],
            "ts",
            max_gap_seconds,
        )
        combined_df = new_sessions_df.unionByName(
            self.spells.read(batch_id), allowMissingColumns=True
        )
        sessions_df = runs.join_spells(combined_df, ["source"], max_gap_seconds).drop(
            "n_times"
        )
        max_ts_df = (
            batch_df.select("ts")
            .unionByName(self.clock.read(batch_id))
            .agg(F.max("ts").alias("ts"))
        )

        candidate_gaps_df = sessions_df.select(
            "source",
            *aliased_columns(
                last_success=col("last_ts"),
                missing_since=col("last_ts") + seconds(max_gap_seconds),
                recovered_at=lead("first_ts").over(
                    Window.partitionBy("source").orderBy("first_ts")
                ),
            ),
        )
        gaps_df = candidate_gaps_df.where(col("missing_since") < max_ts_df.scalar())
        run_concurrently(
            lambda: self.spells.replace(sessions_df, batch_id),
            lambda: self.clock.replace(max_ts_df, batch_id),
            lambda: self.silences.replace(gaps_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.silences.read()
