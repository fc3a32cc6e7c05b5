"""Input table definitions: the declared schema and unique key of each table.

Feeds have at-least-once delivery, so a record may arrive any number of times. Rows with the same
values in a table's ``identity`` columns are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from windrow.config.feeds import VARIABLE_NAMES
from windrow.functions.columns import ColumnOrName


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` in a data directory."""

    name: str
    schema: str
    identity: tuple[str, ...]

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw table, including duplicates."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_files(
        self, spark: SparkSession, data_dir: str, paths: Sequence[str]
    ) -> DataFrame:
        """Read a subset of the table's files, including any partition columns encoded in their paths."""
        reader = spark.read.schema(self.schema)
        is_directory = not paths[0].endswith(f"/{self.name}.parquet")
        return (
            reader.option("basePath", self.path(data_dir)) if is_directory else reader
        ).parquet(*paths)

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files that land in ``folder``."""
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(folder)

    def once(self, df: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """Deduplicate records, returning the key columns and ``columns`` (all columns if none are given).

        Duplicates are dropped map-side. Filter first and select only the required columns to keep the shuffle small.
        """
        projected_df = df.select(*self.identity, *columns) if columns else df
        if all(isinstance(field.dataType, AtomicType) for field in projected_df.schema):
            return projected_df.distinct()
        return projected_df.dropDuplicates(list(self.identity))


VARIABLE_COLUMNS = ", ".join(f"{name} double" for name in VARIABLE_NAMES)

STATION_OBS = Table(
    "station_obs",
    "report_id bigint, station string, valid_ts timestamp_ntz, received_at timestamp_ntz, "
    f"lat double, lon double, {VARIABLE_COLUMNS}",
    identity=("report_id",),
)
STATION_FILES = Table(
    "station_files",
    "file_id bigint, file_name string, fetched_at timestamp_ntz, content string",
    identity=("file_id",),
)
FORECAST_BLOCKS = Table(
    "forecast_blocks",
    "model string, cycle_ts timestamp_ntz, fhr int, variable string, level_hpa int, "
    "lat_idx0 int, lon_idx0 int, cells array<array<float>>",
    identity=(
        "model",
        "cycle_ts",
        "fhr",
        "variable",
        "level_hpa",
        "lat_idx0",
        "lon_idx0",
    ),
)
ENSEMBLE_FORECASTS = Table(
    "ensemble_forecasts",
    "station string, cycle_ts timestamp_ntz, fhr int, variable string, members array<float>",
    identity=("station", "cycle_ts", "fhr", "variable"),
)
SATELLITE_TILES = Table(
    "satellite_tiles",
    "path string, y0 int, x0 int, variables array<struct<name string, pixels array<array<float>>>>",
    identity=("path", "y0", "x0"),
)
RADAR_RAYS = Table(
    "radar_rays",
    "station string, scan_ts timestamp_ntz, ray_no int, site_lat double, site_lon double, "
    "elevation_deg double, azimuth_deg double, first_gate_m int, gate_spacing_m int, "
    "reflectivity array<float>, velocity array<float>, spectrum_width array<float>",
    identity=("station", "scan_ts", "ray_no"),
)
TERRAIN_CELLS = Table(
    "terrain_cells",
    "row_idx bigint, col_idx bigint, elev double",
    identity=("row_idx", "col_idx"),
)
FILE_LISTING = Table(
    "file_listing",
    "bucket string, path string, storage_type string, size_bytes bigint, modified_at timestamp_ntz",
    identity=("bucket", "path"),
)
INGEST_EVENTS = Table(
    "ingest_events",
    "event_id bigint, source string, feed string, ts timestamp_ntz, success boolean, latency_seconds double, "
    "download_seconds double, process_seconds double, upload_seconds double, size_bytes bigint, "
    "store_path string, error_type string, error string",
    identity=("event_id",),
)
SERVICE_REQUESTS = Table(
    "service_requests",
    "request_id bigint, ts timestamp_ntz, kind string, place string, lat string, lon string, bbox string, "
    "source string, bucket string, feeds array<string>, variable string, threshold double",
    identity=("request_id",),
)
METRIC_SAMPLES = Table(
    "metric_samples",
    "metric string, job string, instance string, labels string, ts timestamp_ntz, value double",
    identity=("metric", "job", "instance", "labels", "ts"),
)
LOG_LINES = Table(
    "log_lines",
    "line_id bigint, ts timestamp_ntz, project string, service string, container string, line string",
    identity=("line_id",),
)
