"""Global model forecasts for point requests (``request_id``, ``ts``, ``place``, ``lat``, ``lon``).

Requests with the same grid cell, cycle and start time share a response. Each distinct response is
computed once and joined back to the requests, so popular locations add no extra computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    to_date,
    try_divide,
)

from windrow.config.feeds import GFS
from windrow.functions import geo, units
from windrow.functions.columns import aliased_columns, make_struct
from windrow.functions.cycles import valid_time
from windrow.functions.times import HOUR, floor_time, hours
from windrow.operators import grids
from windrow.operators.asof import join_asof_timestamp
from windrow.operators.grids import BLOCK_KEY, CELL
from windrow.workspace import materialize

HOURS_AHEAD = 24
DAYS_AHEAD = 7
_FORECAST_KEY = ["cycle_ts", *CELL]
_RESPONSE_KEY = [*_FORECAST_KEY, "start"]


def resolve_cell_and_cycle(points: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each point's nearest grid cell and the latest cycle covering it as of ``ts``. Drop points with no cycle."""
    cells_per_degree = GFS.cells_per_degree
    gridded_df = points.withColumns(
        geo.nearest_cell("lat", "lon", cells_per_degree)
    ).withColumns(grids.block_key_columns(cells_per_degree))
    joined_df = join_asof_timestamp(
        gridded_df,
        grids.filter_surface_blocks(blocks, model=GFS),
        BLOCK_KEY,
        "ts",
        "cycle_ts",
    )
    return materialize(joined_df.where(isnotnull("cycle_ts")).drop(*BLOCK_KEY))


def with_hourly_forecast(resolved_points: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add an ``hourly`` array of the conditions for 24 hours, starting at the hour of the request."""
    requests_df = resolved_points.withColumn("start", floor_time("ts", HOUR))
    steps_df = _explode_time_steps(requests_df, "hour", HOURS_AHEAD).withColumn(
        "valid_ts", col("start") + hours(col("hour"))
    )
    values_df = _lookup_forecast_values(
        resolved_points, blocks, "TMP", "UGRD", "VGRD", "PRATE"
    ).withColumn("valid_ts", valid_time())
    conditions = aliased_columns(
        temperature_f=units.kelvin_to_fahrenheit("TMP"),
        wind_mph=units.mps_to_mph(geo.magnitude("UGRD", "VGRD")),
        wind_direction=geo.wind_direction("UGRD", "VGRD"),
        precipitation_mm_h=col("PRATE") * HOUR,
    )
    joined_df = steps_df.join(values_df, [*_FORECAST_KEY, "valid_ts"], "left")
    return _attach_series(
        requests_df, joined_df, struct("hour", "valid_ts", *conditions), "hourly"
    )


def with_daily_forecast(resolved_points: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a ``daily`` array for seven days, starting at the date of the request.

    Each entry has the high, the low and the percentage of forecast hours with precipitation.
    """
    requests_df = resolved_points.withColumn("start", to_date("ts"))
    steps_df = _explode_time_steps(requests_df, "day", DAYS_AHEAD).withColumn(
        "forecast_date", date_add("start", "day")
    )
    aggregates = {
        "high_f": units.kelvin_to_fahrenheit(F.max("TMP")),
        "low_f": units.kelvin_to_fahrenheit(F.min("TMP")),
        "precipitation_probability": try_divide(
            100.0 * count_if(col("PRATE") > 0), count("PRATE")
        ),
    }
    daily_df = (
        _lookup_forecast_values(resolved_points, blocks, "TMP", "PRATE")
        .groupBy(*_FORECAST_KEY, to_date(valid_time()).alias("forecast_date"))
        .agg(*aliased_columns(**aggregates))
    )
    joined_df = steps_df.join(daily_df, [*_FORECAST_KEY, "forecast_date"], "left")
    return _attach_series(
        requests_df, joined_df, struct("day", "forecast_date", *aggregates), "daily"
    )


def format_responses(forecasts: DataFrame) -> DataFrame:
    """Build the nested client response: location, current conditions and any forecast series present."""
    location = make_struct(name=col("place"), lat=col("lat"), lon=col("lon"))
    series_cols = (name for name in ("hourly", "daily") if name in forecasts.columns)
    return forecasts.select(
        "request_id",
        "cycle_ts",
        *aliased_columns(location=location, current=get("hourly", 0)),
        *series_cols,
    )


def _lookup_forecast_values(
    resolved_points: DataFrame, blocks: DataFrame, *variables: str
) -> DataFrame:
    cells_df = resolved_points.select(lit(GFS.name).alias("model"), *_FORECAST_KEY)
    return grids.lookup_cell_values(
        blocks.where(col("model") == GFS.name), cells_df, variables
    )


def _explode_time_steps(
    requests_df: DataFrame, step_col: str, n_steps: int
) -> DataFrame:
    """Return one row per distinct response key and time step."""
    return (
        requests_df.select(*_RESPONSE_KEY)
        .distinct()
        .withColumn(step_col, explode(sequence(lit(0), lit(n_steps - 1))))
    )


def _attach_series(
    requests_df: DataFrame, steps_df: DataFrame, entry: Column, name: str
) -> DataFrame:
    """Collect the entries into a sorted array per response key and join it back to the requests."""
    responses_df = steps_df.groupBy(*_RESPONSE_KEY).agg(
        sort_array(collect_list(entry)).alias(name)
    )
    return requests_df.join(responses_df, _RESPONSE_KEY).drop("start")
