"""Hydrology jobs: flow routing over terrain, snowfall and forecast runoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from windrow.config.feeds import GFS
from windrow.functions.times import HOUR
from windrow.operators import drainage, grids, raster, snowfall, terrain
from windrow.sources.stores import read_with_schema_of, write_without_shuffle
from windrow.sources.tables import FORECAST_BLOCKS, TERRAIN_CELLS
from windrow.workspace import resolve_output_root


def terrain_flow_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's D8 flow direction, the steepest descent among its eight neighbours."""
    return terrain.flow_directions(TERRAIN_CELLS.read(spark, data_dir))


def terrain_flow_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that drain through each cell and identify the sink of its watershed."""
    flow_df = terrain.accumulate(terrain_flow_direction(spark, data_dir), weight=lit(1))
    accumulation = col("flow").cast("long").alias("accumulation")
    return flow_df.select(
        *raster.CELL, accumulation, "sink_row_idx", "sink_col_idx", "n_steps"
    )


def terrain_filled_drainage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tile: int = raster.TILE_SIZE,
) -> DataFrame:
    """Fill depressions to their spill elevation and route flow across ponds and flats, so no flow path ends in a pit.

    Cells with a missing neighbour are outlets, and ``accumulation`` counts the cells that drain through each cell.
    Writes ``drainage_tiles`` without splitting any tile across files. Results do not depend on the ``tile`` size.
    """
    table_path = f"{resolve_output_root(spark, output_dir, 'terrain_filled_drainage')}/drainage_tiles"
    drainage_df = drainage.drain(TERRAIN_CELLS.read(spark, data_dir), tile=tile)
    flow_df = terrain.accumulate(
        drainage_df, lit(1), tile, carried=drainage_df.drop(*raster.CELL).columns
    )
    result_df = flow_df.select(
        *drainage_df.columns, col("flow").cast("long").alias("accumulation")
    )
    write_without_shuffle(result_df.withColumns(raster.tile_of(tile)), table_path)
    return read_with_schema_of(result_df, table_path)


def terrain_snowfall_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    lapse_c_per_m: float = snowfall.LAPSE_RATE_C_PER_M,
) -> DataFrame:
    """Downscale the latest forecast to each terrain cell's elevation and compute total snowfall."""
    return snowfall.forecast_snowfall(
        TERRAIN_CELLS.read(spark, data_dir),
        FORECAST_BLOCKS.read(spark, data_dir),
        lapse_c_per_m,
    )


def flash_flood_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    min_runoff: float = 500.0,
    hours_ahead: int = 24,
) -> DataFrame:
    """Route the peak forecast rain rate over the terrain and list the connected channels with high runoff.

    A cell's runoff is the rain rate, in mm/h, summed over all cells that drain through it.
    """
    rain_rates_df = grids.filter_surface_blocks(
        FORECAST_BLOCKS.read(spark, data_dir), "PRATE", model=GFS
    )
    peak_rain_df = (
        grids.explode_to_cells(rain_rates_df.where(col("fhr").between(0, hours_ahead)))
        .groupBy(*grids.CELL)
        .agg((F.max("value") * HOUR).alias("rain"))
    )
    return terrain.flood_hotspots(
        TERRAIN_CELLS.read(spark, data_dir), peak_rain_df, min_runoff
    )
