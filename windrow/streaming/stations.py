"""Streaming jobs for ground-station files and reports."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    isnotnull,
    isnull,
    regexp_extract,
    row_number,
    struct,
    to_date,
    trunc,
    try_to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from windrow.config import settings
from windrow.config.feeds import STALENESS_THRESHOLD_SECONDS, VARIABLE_NAMES
from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.numbers import finite
from windrow.functions.times import HOUR, floor_time, hours
from windrow.operators import quality, reports, runs, watches
from windrow.operators.reports import REPORT_KEY
from windrow.operators.series import Lag
from windrow.sources import files, station_csv
from windrow.sources.stores import create_empty_df, write_table
from windrow.sources.tables import (
    SERVICE_REQUESTS,
    STATION_FILES,
    STATION_OBS,
    VARIABLE_COLUMNS,
)
from windrow.streaming.inbox import BATCH_BYTES
from windrow.streaming.jobs import (
    StreamingJob,
    DeduplicatingJob,
    IncrementalAggregationJob,
    BatchTimeRange,
)
from windrow.streaming.tables import DailyLog, KeyedTable, StateTable
from windrow.workspace import materialize, resolve_output_root, run_concurrently

GRACE_HOURS = 2


def stream_station_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest station files continuously. Refetching a file replaces its earlier rows."""
    root = resolve_output_root(spark, output_dir, "stream_station_files")
    return StationFiles(spark, root).replay(data_dir, batch_bytes)


def stream_station_qc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limits_file: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Quality-check each incoming report against its station's previous report, handling out-of-order arrival."""
    root = resolve_output_root(spark, output_dir, "stream_station_qc")
    return StationChecks(spark, root, limits_file).replay(data_dir, batch_bytes)


def stream_station_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize each station's reports, so that outages appear as gaps between sessions."""
    root = resolve_output_root(spark, output_dir, "stream_station_sessions")
    return StationSessions(spark, root).replay(data_dir, batch_bytes)


def stream_late_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain hourly station aggregates that close two hours after the hour ends, and count late reports."""
    root = resolve_output_root(spark, output_dir, "stream_late_reports")
    return LateReports(spark, root).replay(data_dir, batch_bytes)


def stream_threshold_watches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Match incoming reports against user-defined thresholds, keeping one notification per watch, station and day.

    New watches are backfilled against the reports from earlier runs.
    Watches that can never match are written to ``rejected`` with the reason.
    """
    root = resolve_output_root(spark, output_dir, "stream_threshold_watches")
    requested_watches = watches.validate_watches(SERVICE_REQUESTS.read(spark, data_dir))
    notifications, _ = run_concurrently(
        lambda: ThresholdWatches(
            spark, root, watches.explode_stations(requested_watches)
        ).replay(data_dir, batch_bytes),
        lambda: write_table(
            requested_watches.where(isnotnull("error")), f"{root}/rejected"
        ),
    )
    return notifications


class StationFiles(StreamingJob):
    """Stores each file's latest fetch in ``files``, valid lines in ``observations`` and invalid lines in ``rejected``.

    A row in ``observations`` is current only while ``files`` references its fetch, so upserting a file name
    atomically replaces all of that file's rows, even if the new fetch has none.
    """

    source = STATION_FILES

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        fetch_schema = "file_name string, file_id bigint, fetched_at timestamp_ntz"
        # Partition by the first date in the file name, which is the same for every fetch of that file.
        file_date = try_to_date(
            regexp_extract("file_name", r"_([12]\d{7})_", 1), "yyyyMMdd"
        )
        self.files = KeyedTable(
            spark,
            f"{root}/files",
            fetch_schema,
            ["file_name"],
            fill_null(file_date, date(1970, 1, 1)),
        )
        observation_schema = f"{fetch_schema}, station string, valid_ts timestamp_ntz, {VARIABLE_COLUMNS}"
        self.observations = DailyLog(
            spark, f"{root}/observations", observation_schema, "fetched_at"
        )
        rejected_schema = f"{fetch_schema}, line_no int, line string, reason string"
        self.rejected = DailyLog(
            spark, f"{root}/rejected", rejected_schema, "fetched_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self.files.versions.days_of(batch)
        fetch_version = struct("fetched_at", "file_id")
        stored_fetches = self.files.read(batch_id, days).select(
            "file_name", fetch_version.alias("stored")
        )
        latest_first = Window.partitionBy("file_name").orderBy(
            desc("fetched_at"), desc("file_id")
        )
        newer_fetches = (
            batch.withColumn("rank", row_number().over(latest_first))
            .where("rank = 1")
            .join(stored_fetches, "file_name", "left")
            .where(isnull("stored") | (fetch_version > col("stored")))
        )
        lines = station_csv.parse_lines(newer_fetches)
        run_concurrently(
            lambda: self.observations.append(station_csv.accepted(lines), batch_id),
            lambda: self.rejected.append(station_csv.rejected(lines), batch_id),
        )
        self.files.upsert(newer_fetches.select(*station_csv.FILE_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        current = self.observations.read().join(
            self.files.read(), ["file_name", "file_id"], "left_semi"
        )
        return current.select("file_name", "file_id", *REPORT_KEY, *VARIABLE_NAMES)


class StationChecks(StreamingJob):
    """Stores reports with their QC flags in ``checked``, and each station's reporting days in ``calendar``.

    A new report affects its own flags and those of the next report. The calendar locates the days of the
    adjacent reports, however long the gap between them, so only those days are rechecked.
    """

    source = STATION_OBS

    def __init__(self, spark: SparkSession, root: str, limits_file: str | None = None):
        super().__init__(spark, root)
        self.limits = settings.qc_limits(limits_file)
        variable_fields = ", ".join(
            f"{name} double, {name}_flag boolean" for name in self.limits
        )
        schema = f"station string, valid_ts timestamp_ntz, report_id bigint, {variable_fields}"
        self.checked = KeyedTable(
            spark, f"{root}/checked", schema, REPORT_KEY, "valid_ts"
        )
        # The calendar is small, so partition it by year.
        self.calendar = DailyLog(
            spark,
            f"{root}/calendar",
            "station string, date date",
            trunc("date", "year"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return reports.to_metric(
            stream.select(*REPORT_KEY, "report_id", *self.limits), self.limits
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        station_days = materialize(self._days_to_check(batch, batch_id))
        days = set(station_days.agg(collect_set("date")).first()[0])
        stored_reports = (
            self.checked.versions.read(batch_id, days)
            .withColumn("date", to_date("valid_ts"))
            .join(station_days, ["station", "date"], "left_semi")
        )
        run_concurrently(
            lambda: self.checked.upsert(
                self._changed_reports(batch, stored_reports), batch_id
            ),
            lambda: self.calendar.append(
                station_days.where("is_unlisted").select("station", "date"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.checked.read().drop(*self.limits)

    def _days_to_check(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's (station, date) pairs, plus the station's previous and next reporting day for each."""
        batch_days = batch.select(
            "station", *aliased_columns(date=to_date("valid_ts"), is_new=True)
        ).distinct()
        station_calendar = self.calendar.read(batch_id).join(
            batch_days.select("station").distinct(), "station", "left_semi"
        )
        stored_days = station_calendar.select(
            "station", "date", *aliased_columns(is_new=False)
        )
        all_days = (
            batch_days.unionByName(stored_days)
            .groupBy("station", "date")
            .agg(
                *aliased_columns(
                    is_touched=F.max("is_new"), is_unlisted=F.min("is_new")
                )
            )
        )
        adjacent_window = (
            Window.partitionBy("station").orderBy("date").rowsBetween(-1, 1)
        )
        return all_days.withColumn(
            "is_needed", F.max("is_touched").over(adjacent_window)
        ).where("is_needed")

    def _changed_reports(
        self, batch: DataFrame, stored_reports: DataFrame
    ) -> DataFrame:
        columns = ["report_id", *self.limits]
        versions = batch.select(
            *REPORT_KEY, *columns, *aliased_columns(is_new=True)
        ).unionByName(
            stored_reports.select(*REPORT_KEY, *columns, *aliased_columns(is_new=False))
        )
        latest = reports.get_latest_reports(versions, [*columns, "is_new"])
        flags = (
            expr(f"{name}_step_flag OR {name}_min_flag AS {name}_flag")
            for name in self.limits
        )
        flagged = quality.flag_reports(latest, self.limits, follows_new=Lag("is_new"))
        return flagged.where("is_new OR follows_new").select(
            *REPORT_KEY, *columns, *flags
        )


class StationSessions(DeduplicatingJob):
    """Maintains ``sessions``. When a session is extended or merged, its old row gets a tombstone (``n_times = 0``)."""

    source = STATION_OBS
    identity = REPORT_KEY
    record_ts = "valid_ts"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "station string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_times bigint"
        self.sessions = KeyedTable(
            spark,
            f"{root}/sessions",
            schema,
            ["station", "first_ts", "last_ts"],
            "last_ts",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*REPORT_KEY)

    def take(
        self, records: DataFrame, time_range: BatchTimeRange, batch_id: int
    ) -> None:
        gap_seconds = STALENESS_THRESHOLD_SECONDS["asos"]
        earliest_end = (time_range.first - timedelta(seconds=gap_seconds)).date()
        candidate_days = [
            day for day in self.sessions.versions.stored_days() if day >= earliest_end
        ]
        stored_sessions = self.sessions.read(batch_id, candidate_days).where(
            "n_times > 0"
        )
        partial_sessions = runs.short_spells(
            records, ["station"], "valid_ts", gap_seconds
        )
        merged_sessions = runs.join_spells(
            partial_sessions.unionByName(stored_sessions), ["station"], gap_seconds
        )
        changed_sessions = (
            merged_sessions.unionByName(
                stored_sessions.withColumnRenamed("n_times", "n_stored"),
                allowMissingColumns=True,
            )
            .groupBy(*self.sessions.keys)
            .agg(
                *(
                    fill_null(F.max(name), 0).alias(name)
                    for name in ("n_times", "n_stored")
                )
            )
            .where("n_times != n_stored")
        )
        self.sessions.upsert(changed_sessions.drop("n_stored"), batch_id)

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .where("n_times > 0")
            .withColumnRenamed("n_times", "n_reports")
        )


class LateReports(IncrementalAggregationJob):
    """Maintains aggregates per station and hour in ``hours``, and routes reports that miss the cutoff to ``late``."""

    source = STATION_OBS
    identity = STATION_OBS.identity
    record_ts = "valid_ts"
    table_name = "hours"
    schema = "station string, hour_ts timestamp_ntz, n_on_time bigint, n_late bigint, max_wind_speed double"
    keys = ("station", "hour_ts")
    key_ts = "hour_ts"
    key_lead = timedelta(hours=1)
    merge = {"n_on_time": F.sum, "n_late": F.sum, "max_wind_speed": F.max}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.late = DailyLog(spark, f"{root}/late", STATION_OBS.schema, "received_at")

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour_ts = floor_time("valid_ts", HOUR)
        is_late = col("received_at") > hour_ts + hours(1 + GRACE_HOURS)
        return stream.withColumns({"hour_ts": hour_ts, "is_late": is_late})

    def take(
        self, records: DataFrame, time_range: BatchTimeRange, batch_id: int
    ) -> None:
        late_reports = records.where("is_late").drop("hour_ts", "is_late")
        run_concurrently(
            partial(super().take, records, time_range, batch_id),
            partial(self.late.append, late_reports, batch_id),
        )

    def contributions(self, records: DataFrame) -> DataFrame:
        is_late = col("is_late")
        counts = aliased_columns(
            n_on_time=(~is_late).cast("long"), n_late=is_late.cast("long")
        )
        return records.select(
            *self.keys,
            *counts,
            when(~is_late, finite("wind_speed")).alias("max_wind_speed"),
        )


class ThresholdWatches(IncrementalAggregationJob):
    """Maintains the ``notices`` table for ``station_watches``, which has one row per watch and station.

    ``served`` lists the watches already evaluated against all committed reports. Any others are backfilled on start.
    """

    source = STATION_OBS
    identity = STATION_OBS.identity
    record_ts = "valid_ts"
    table_name = "notices"
    schema = "request_id bigint, station string, obs_date date, n_reports bigint, first_ts timestamp_ntz, peak_value double"
    keys = ("request_id", "station", "obs_date")
    key_ts = "obs_date"
    key_lead = timedelta(days=1)
    merge = {"n_reports": F.sum, "first_ts": F.min, "peak_value": F.max}

    def __init__(self, spark: SparkSession, root: str, station_watches: DataFrame):
        super().__init__(spark, root)
        self.watches = station_watches
        self.served = StateTable(
            spark, f"{root}/served", station_watches.schema.toNullable().toDDL()
        )

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        self._serve_new_watches()
        return super().start(stream, **trigger)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("report_id", *REPORT_KEY, *VARIABLE_NAMES)

    def contributions(self, records: DataFrame) -> DataFrame:
        return self._matches(records, self.served.read())

    def _serve_new_watches(self) -> None:
        """Backfill notifications for new watches, using a negative batch id so they precede every real batch."""
        active_watches = self.served.read()
        new_watches = self.watches.join(active_watches, "request_id", "left_anti")
        if new_watches.isEmpty():
            return
        version = self.served.next_version()
        if committed_ids := files.list_versions(
            self.spark, f"{self.root}/checkpoint/commits"
        ):
            records_table = self.records_like(
                self.prepare(create_empty_df(self.spark, STATION_OBS.schema))
            )
            committed_records = records_table.read(before=max(committed_ids) + 1)
            agg_exprs = (
                agg_func(name).alias(name) for name, agg_func in self.merge.items()
            )
            self.totals.upsert(
                self._matches(committed_records, new_watches)
                .groupBy(*self.keys)
                .agg(*agg_exprs),
                -1 - version,
            )
        self.served.replace(active_watches.unionByName(new_watches), version)

    @staticmethod
    def _matches(records: DataFrame, station_watches: DataFrame) -> DataFrame:
        return watches.matches(
            watches.filter_candidate_reports(records, station_watches), station_watches
        )
