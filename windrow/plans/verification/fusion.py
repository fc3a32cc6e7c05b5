"""Jobs that align the data sources in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from windrow.config.feeds import GFS
from windrow.functions.numbers import floor_div
from windrow.operators import fusion
from windrow.sources.stores import read_with_schema_of, write_chunks
from windrow.sources.tables import (
    FORECAST_BLOCKS,
    RADAR_RAYS,
    SATELLITE_TILES,
    STATION_OBS,
)
from windrow.workspace import resolve_output_root


def station_forecast_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each station report to the latest global forecast for its location initialized by the report time."""
    return fusion.align_forecasts(
        STATION_OBS.read(spark, data_dir), FORECAST_BLOCKS.read(spark, data_dir)
    )


def station_radar_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join station reports to the latest scan, at most 30 minutes old, of every radar within 230 km."""
    return fusion.align_radars(
        STATION_OBS.read(spark, data_dir), RADAR_RAYS.read(spark, data_dir)
    )


def multi_source_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fuse station, radar and satellite data into an hourly 0.25-degree ``cube``, date-partitioned and spatially chunked."""
    table_path = f"{resolve_output_root(spark, output_dir, 'multi_source_cube')}/cube"
    input_dfs = (
        source.read(spark, data_dir)
        for source in (STATION_OBS, RADAR_RAYS, SATELLITE_TILES)
    )
    cube_df = fusion.build_analysis_cube(*input_dfs)
    chunk_cols = {
        "chunk_lat": floor_div("lat_idx", GFS.chunk_rows),
        "chunk_lon": floor_div("lon_idx", GFS.chunk_cols),
    }
    write_chunks(
        cube_df.withColumns({"date": to_date("hour_ts"), **chunk_cols}),
        table_path,
        ["date"],
        [*chunk_cols, "hour_ts"],
    )
    return read_with_schema_of(cube_df, table_path)
