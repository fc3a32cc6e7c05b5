"""Terrain features, precomputed as tiles for downstream jobs and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import analysis, raster, terrain
from windrow.sources.stores import (
    read_with_schema_of,
    write_without_shuffle,
    write_chunks,
)
from windrow.sources.tables import FORECAST_BLOCKS, TERRAIN_CELLS
from windrow.workspace import resolve_output_root


def terrain_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute slope, aspect and curvature for every cell, and write them to ``shape_tiles``."""
    root = resolve_output_root(spark, output_dir, "terrain_features")
    return _write_tiles(
        terrain.surface_shape(TERRAIN_CELLS.read(spark, data_dir)),
        f"{root}/shape_tiles",
    )


def terrain_sky_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the horizon angle and sky view factor for every cell, and write them to ``sky_tiles``."""
    root = resolve_output_root(spark, output_dir, "terrain_sky_view")
    return _write_tiles(
        terrain.sky_view(TERRAIN_CELLS.read(spark, data_dir)), f"{root}/sky_tiles"
    )


def terrain_tile_pyramid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the terrain tile pyramid, from single cells to the whole globe, with each pixel's elevation error.

    Writes ``pyramid``, partitioned by level. A 256 x 256 pixel tile is never split across files.
    """
    table_path = (
        f"{resolve_output_root(spark, output_dir, 'terrain_tile_pyramid')}/pyramid"
    )
    pixels = terrain.pyramid(TERRAIN_CELLS.read(spark, data_dir))
    write_chunks(pixels, table_path, ["level"], raster.TILE)
    return read_with_schema_of(pixels, table_path)


def terrain_wind_exposure(
    spark: SparkSession, data_dir: str, *, alert_kt: float = analysis.RIDGE_ALERT_KT
) -> DataFrame:
    """Compute each cell's maximum upslope lift from the forecast wind, and flag gales on ridge lines."""
    return analysis.compute_wind_exposure(
        TERRAIN_CELLS.read(spark, data_dir),
        FORECAST_BLOCKS.read(spark, data_dir),
        alert_kt,
    )


def _write_tiles(features: DataFrame, path: str) -> DataFrame:
    """Write 512 x 512 cell tiles, keyed by ``tile_row`` and ``tile_col``, without splitting a tile across files."""
    write_without_shuffle(features.withColumns(raster.tile_of(raster.TILE_SIZE)), path)
    return read_with_schema_of(features, path)
