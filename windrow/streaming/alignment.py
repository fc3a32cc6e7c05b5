"""Stream-stream join of rain gauge reports with the radar echoes over each gauge during the reported hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    when,
)

from windrow.config.feeds import GFS
from windrow.functions import geo, units
from windrow.functions.columns import all_of, aliased_columns, fill_null
from windrow.functions.numbers import finite
from windrow.functions.times import HOUR, time_bucket, time_literal, to_instant
from windrow.operators import radar
from windrow.operators.grids import CELL
from windrow.sources import files
from windrow.sources.tables import RADAR_RAYS, STATION_OBS
from windrow.streaming.inbox import BATCH_BYTES, Inbox
from windrow.streaming.notices import NotificationJob
from windrow.workspace import resolve_output_root

WET_THRESHOLD_DBZ = 20.0
_EVENT_TIME_COLUMNS = {STATION_OBS: "valid_ts", RADAR_RAYS: "scan_ts"}
_RAY_GEOMETRY_COLUMNS = (
    "site_lat",
    "site_lon",
    "azimuth_deg",
    "first_gate_m",
    "gate_spacing_m",
)
# Watermarks have millisecond precision, and the join evicts a report from its state one millisecond later.
_CLOSING_MARGIN = timedelta(milliseconds=3)


def stream_gauge_radar_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
    is_complete: bool = True,
) -> DataFrame:
    """Join the station and radar feeds to check each rain gauge report against the echoes for its cell and hour.

    The ``outcome`` is ``uncovered``, ``no_reading``, ``radar_only``, ``gauge_only`` or ``agree``, and is never updated.
    By default, both tables are assumed complete up to their latest row, and every report gets an outcome. If one feed
    may lag the other, set ``is_complete=False`` to defer each report until a run in which both have advanced past it.
    """
    root = resolve_output_root(spark, output_dir, "stream_gauge_radar_check")
    rays = RADAR_RAYS.stream(
        spark, Inbox(spark, RADAR_RAYS, f"{root}/{RADAR_RAYS.name}").glob
    )
    return GaugeRadarCheck(spark, root, rays, state_partitions).replay(
        data_dir, batch_bytes, is_complete
    )


class GaugeRadarCheck(NotificationJob):
    """Left outer join of the report stream with the ``rays`` stream on GFS grid cell and an event-time range.

    Each side is aggregated first, which deduplicates it and reduces a radar volume to one row per cell before any
    shuffle. The aggregation also buffers each row until both feeds have passed its event time, so a report is joined
    with all of its echoes in a single micro-batch. The join then evicts the report from state, and evicts echoes an
    hour later. While a feed is idle, only a heartbeat (see ``beat``) advances the watermark.
    """

    source = STATION_OBS
    ordered_by = "valid_ts"
    schema = (
        "report_id bigint, station string, valid_ts timestamp_ntz, "
        "n_volumes bigint, max_dbz double, gauge_mm double, outcome string"
    )
    notice_ts = "valid_ts"
    grace_seconds = 1

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rays: DataFrame,
        state_partitions: int | None = None,
        grace_seconds: int | None = None,
    ):
        super().__init__(spark, root, state_partitions, grace_seconds)
        self.rays = rays
        self.is_more_waiting = False

    def beat(self, event_time: datetime) -> None:
        """Write a heartbeat signaling that both feeds have reached ``event_time``."""
        heartbeat_dir = (
            f"{self.root}/beats/{(event_time - datetime.min) // timedelta.resolution}"
        )
        # Spark filters out null join keys before they reach the watermark, so heartbeats use an off-grid sentinel cell.
        heartbeat_columns = aliased_columns(
            **dict.fromkeys(_EVENT_TIME_COLUMNS.values(), time_literal(event_time)),
            **dict.fromkeys(CELL, -1),
        )
        self.spark.range(1, numPartitions=1).select(*heartbeat_columns).write.parquet(
            heartbeat_dir, mode="append"
        )

    def settings(self) -> dict[str, str]:
        """Also disable no-data micro-batches while input is pending, since the next batch will apply the watermark."""
        return {
            **super().settings(),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                not self.is_more_waiting
            ),
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        join_condition = expr(
            "gauge.lat_idx = echo.lat_idx AND gauge.lon_idx = echo.lon_idx AND gauge.hour = echo.hour "
            "AND scan_at <= valid_at AND scan_at > valid_at - INTERVAL 1 HOUR"
        )
        joined_df = (
            self._gauges(stream_df)
            .alias("gauge")
            .join(self._echoes().alias("echo"), join_condition, "left")
        )
        return joined_df.select(
            "report_id", "station", "valid_ts", "gauge_mm", "radar", "dbz"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_radar_wet = fill_null(col("max_dbz") >= WET_THRESHOLD_DBZ, False)
        is_gauge_wet = col("gauge_mm") > 0
        outcome = (
            when(col("n_volumes") == 0, "uncovered")
            .when(isnull("gauge_mm"), "no_reading")
            .when(is_radar_wet == is_gauge_wet, "agree")
            .when(is_radar_wet, "radar_only")
            .otherwise("gauge_only")
        )
        by_report = batch_df.where(isnotnull("report_id")).groupBy(
            "report_id", "station", "valid_ts"
        )
        summary_df = by_report.agg(
            *aliased_columns(
                n_volumes=count("radar"),
                max_dbz=F.max("dbz"),
                gauge_mm=F.max("gauge_mm"),
            )
        )
        super().write(summary_df.withColumn("outcome", outcome), batch_id)

    def replay(
        self, data_dir: str, batch_bytes: int = BATCH_BYTES, is_complete: bool = True
    ) -> DataFrame:
        """Replay new data from both tables, interleaved in event-time order, two segments at a time."""
        inboxes = self.inboxes(batch_bytes)
        heartbeats = files.list_versions(self.spark, f"{self.root}/beats")
        last_heartbeat_ts = (
            datetime.min + max(heartbeats) * timedelta.resolution
            if heartbeats
            else None
        )
        for inbox in inboxes:
            high_water_mark = max(
                filter(None, [last_heartbeat_ts, inbox.newest()]), default=None
            )
            inbox.cut(
                data_dir,
                _EVENT_TIME_COLUMNS[inbox.table],
                high_water_mark and self.earliest_after(high_water_mark),
            )
        latest_times = [inbox.newest() or datetime.min for inbox in inboxes]
        if max(latest_times) == datetime.min:
            return self.result()

        end_ts = (
            max(latest_times) + timedelta(seconds=self.grace_seconds) + _CLOSING_MARGIN
            if is_complete
            else min(latest_times)
        )
        pending = sorted(
            ((segment, inbox) for inbox in inboxes for segment in inbox.waiting()),
            key=lambda pair: pair[0],
        )
        for offset in range(0, max(len(pending), 1), len(inboxes)):
            for segment, inbox in pending[offset : offset + len(inboxes)]:
                inbox.publish(segment)
            remaining_starts = [
                segment.start for segment, _ in pending[offset + len(inboxes) :]
            ]
            self.beat(min([*remaining_starts, end_ts]))
            self.is_more_waiting = bool(remaining_starts)
            self.drain(inboxes[0].glob)
        return self.result()

    def inboxes(self, batch_bytes: int = BATCH_BYTES) -> list[Inbox]:
        """Return the report and ray inboxes. Each exposes its quarantined late rows through ``set_aside``."""
        return [
            Inbox(self.spark, table, f"{self.root}/{table.name}", batch_bytes)
            for table in _EVENT_TIME_COLUMNS
        ]

    def set_aside(self) -> DataFrame:
        return self.inboxes()[0].set_aside()

    def _gauges(self, reports_df: DataFrame) -> DataFrame:
        """Return deduplicated gauge reports with their grid cell and hour bucket."""
        cell = geo.nearest_cell(finite("lat"), finite("lon"), GFS.cells_per_degree)
        gauge_mm = when(
            col("precipitation") >= 0, units.inches_to_mm(finite("precipitation"))
        )
        gauges_df = reports_df.select(
            "report_id",
            "station",
            "valid_ts",
            *aliased_columns(**cell, gauge_mm=gauge_mm),
        )
        watermarked_df = self._timed(
            gauges_df.withColumn("valid_at", to_instant("valid_ts")),
            "valid_ts",
            "valid_at",
        )
        return (
            watermarked_df.groupBy(*watermarked_df.columns)
            .count()
            .withColumn("hour", time_bucket("valid_ts", HOUR))
        )

    def _echoes(self) -> DataFrame:
        """Return the maximum reflectivity per radar volume and cell, once for each of the two hours it can match.

        The event time and the null check on geometry are evaluated per ray, before exploding rays into gates.
        """
        rays_df = self.rays.where(
            all_of(map(isnotnull, _RAY_GEOMETRY_COLUMNS))
        ).withColumn("scan_at", to_instant("scan_ts"))
        points_df = radar.reflectivity_points(
            rays_df, with_empty=True, carried=["scan_at"]
        )
        cell = geo.nearest_cell("lat", "lon", GFS.cells_per_degree)
        # The indices are never null. Unless they are non-nullable, Spark recomputes them per gate to filter null join keys.
        key_columns = aliased_columns(
            radar=col("station"),
            **{name: fill_null(index, -1) for name, index in cell.items()},
        )
        gates_df = points_df.select("scan_ts", "scan_at", "dbz", *key_columns)
        by_cell = self._timed(gates_df, "scan_ts", "scan_at").groupBy(
            "radar", "scan_ts", "scan_at", *CELL
        )
        hour = time_bucket("scan_ts", HOUR)
        return by_cell.agg(F.max("dbz").alias("dbz")).withColumn(
            "hour", explode(array(hour, hour + 1))
        )

    def _timed(self, df: DataFrame, ts_col: str, watermark_col: str) -> DataFrame:
        """Union ``df`` with the heartbeats and set a watermark on ``watermark_col``.

        ``df`` must already have ``watermark_col``, derived from ``ts_col``. The heartbeats' null columns come from the
        reader: with null literals, Spark would optimize the join away in any batch with no other rows on that side.
        """
        heartbeats_df = self.spark.readStream.schema(df.schema).parquet(
            f"{self.root}/beats/*"
        )
        combined_df = df.unionByName(
            heartbeats_df.withColumn(watermark_col, to_instant(ts_col))
        )
        return combined_df.withWatermark(watermark_col, f"{self.grace_seconds} seconds")
