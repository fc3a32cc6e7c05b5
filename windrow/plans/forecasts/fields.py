"""Jobs that flatten forecast fields to one row per grid cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from windrow.config.feeds import (
    DEFAULT_LEVELS_HPA,
    DEFAULT_VARIABLES,
    DOMAINS,
    GFS,
    MODELS,
    Domain,
)
from windrow.functions.cycles import model_attribute
from windrow.functions.numbers import floor_div
from windrow.operators import analysis, grids
from windrow.sources.stores import read_with_schema_of, write_chunks
from windrow.sources.tables import FORECAST_BLOCKS, STATION_OBS
from windrow.workspace import resolve_output_root


def forecast_surface_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the surface fields to one row per grid cell, with wind speed, direction and display units."""
    return grids.get_surface_cells(FORECAST_BLOCKS.read(spark, data_dir))


def forecast_domain_subset(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = GFS.name,
    domains: Sequence[str] = tuple(DOMAINS),
    bbox: Sequence[float] | None = None,
    variables: Sequence[str] = DEFAULT_VARIABLES,
    levels: Sequence[int] = DEFAULT_LEVELS_HPA,
) -> DataFrame:
    """Subset a forecast by named domain, variable and level. Unknown domains fall back to CONUS.

    ``bbox`` (west, east, south, north) overrides ``domains``. A box from 170 to 190 crosses the antimeridian.
    """
    selected_domains = (
        {Domain("bbox", *bbox)}
        if bbox
        else {DOMAINS.get(name, DOMAINS["CONUS"]) for name in domains}
    )
    return grids.subset_domains(
        FORECAST_BLOCKS.read(spark, data_dir),
        sorted(selected_domains),
        variables,
        levels,
        MODELS[model],
    )


def forecast_freezing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the freezing level height and the derived snow level for every forecast cell."""
    return analysis.compute_freezing_levels(FORECAST_BLOCKS.read(spark, data_dir))


def surface_temperature_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    influence_km: float = analysis.INFLUENCE_RADIUS_KM,
) -> DataFrame:
    """Correct each model's latest surface temperature using nearby station observations.

    Stations that differ from the model by more than 10 K are treated as faulty. Writes ``analysis`` in spatial chunks,
    partitioned by date.
    """
    table_path = f"{resolve_output_root(spark, output_dir, 'surface_temperature_analysis')}/analysis"
    blocks = FORECAST_BLOCKS.read(spark, data_dir)
    observations = STATION_OBS.read(spark, data_dir)
    analysis_df = analysis.compute_temperature_analysis(
        blocks, observations, influence_km
    )
    chunk_columns = {
        "chunk_lat": floor_div("lat_idx", model_attribute("model", "chunk_rows")),
        "chunk_lon": floor_div("lon_idx", model_attribute("model", "chunk_cols")),
    }
    chunked_df = analysis_df.withColumns({"date": to_date("valid_ts"), **chunk_columns})
    write_chunks(
        chunked_df, table_path, ["date"], ["model", "valid_ts", *chunk_columns]
    )
    return read_with_schema_of(analysis_df, table_path)
