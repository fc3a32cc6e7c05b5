"""Downscale the global model's temperature to each terrain cell's elevation to distinguish snow from rain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    max_by,
    when,
)

from windrow.config.feeds import GFS
from windrow.functions import units
from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.cycles import valid_time
from windrow.functions.numbers import is_finite
from windrow.functions.times import HOUR, seconds_between
from windrow.operators import grids, raster, terrain

LAPSE_RATE_C_PER_M = 0.0065


def forecast_snowfall(
    cells: DataFrame, blocks: DataFrame, lapse_c_per_m: float = LAPSE_RATE_C_PER_M
) -> DataFrame:
    """Return the minimum temperature, total precipitation, snowfall and snow onset of each terrain cell with a forecast.

    A terrain cell is colder than its model cell by the lapse rate times its height above the model cell's mean
    elevation. Each valid time of the latest forecast starts a time step that lasts until the next one, or one hour for
    the final step. Precipitation counts as snow at or below 0 degrees Celsius.

    To avoid joining terrain cells to time steps, the two are unioned and sorted together within each model cell (at
    most 900 x 900 terrain cells): terrain cells by cooling and steps by temperature. The steps that produce snow in a
    terrain cell are then exactly those that precede it in the window.
    """
    terrain_cells = cells.where(is_finite("elev")).select(
        *raster.CELL, "elev", *aliased_columns(**terrain.forecast_cell())
    )
    model_cell_window = Window.partitionBy(*grids.CELL)
    step_seconds = seconds_between(
        "valid_ts", lead("valid_ts").over(model_cell_window.orderBy("valid_ts"))
    )
    cooling = lapse_c_per_m * (col("elev") - avg("elev").over(model_cell_window))
    cells_and_steps = (
        terrain_cells.unionByName(
            _get_latest_forecast_steps(blocks), allowMissingColumns=True
        )
        .repartition(*grids.CELL)
        .distinct()
        .withColumns(
            {"amount": col("rate") * fill_null(step_seconds, HOUR), "cooling": cooling}
        )
    )
    temperature_window = model_cell_window.orderBy(
        coalesce("celsius", "cooling"), isnull("celsius")
    )
    freezing_steps_window = temperature_window.rowsBetween(Window.unboundedPreceding, 0)
    all_steps_window = temperature_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metrics = aliased_columns(
        min_temperature_c=F.min("celsius").over(all_steps_window) - col("cooling"),
        precipitation_mm=F.sum("amount").over(all_steps_window),
        snow_mm=fill_null(F.sum("amount").over(freezing_steps_window), 0.0),
        first_snow_ts=F.min(when(col("amount") > 0, col("valid_ts"))).over(
            freezing_steps_window
        ),
    )
    return cells_and_steps.select(*raster.CELL, *metrics).where(
        isnotnull("min_temperature_c")
    )


def _get_latest_forecast_steps(blocks: DataFrame) -> DataFrame:
    """Return temperature and precipitation rate per model cell and valid time, from the latest cycle that has both."""
    variables = ["TMP", "PRATE"]
    surface_blocks = grids.filter_surface_blocks(blocks, *variables, model=GFS)
    complete_rows = grids.pivot_variables(surface_blocks, variables).dropna(
        subset=variables
    )
    return complete_rows.groupBy(*grids.CELL, valid_time().alias("valid_ts")).agg(
        *aliased_columns(
            celsius=units.kelvin_to_celsius(max_by("TMP", "cycle_ts")),
            rate=max_by("PRATE", "cycle_ts"),
        )
    )
