"""Products derived from forecast fields, alone or combined with station observations or terrain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from windrow.config.feeds import GFS, MODELS
from windrow.functions import geo, units
from windrow.functions.columns import (
    aliased_columns,
    fill_null,
    make_struct,
    inline_structs,
)
from windrow.functions.cycles import model_attribute, valid_time
from windrow.functions.numbers import is_finite
from windrow.operators import grids, raster, terrain, verification
from windrow.operators.grids import CELL
from windrow.operators.overlap import explode_overlapping_chunks
from windrow.workspace import materialize

FREEZING_K = 273.15
INFLUENCE_RADIUS_KM = 50
MAX_DEPARTURE_K = 10.0
RIDGE_ALERT_KT = 50.0


def compute_freezing_levels(blocks: DataFrame) -> DataFrame:
    """Compute the lowest freezing level (``height_m``) for each cycle, forecast hour and cell.

    The height is interpolated between two pressure levels. ``status`` flags a height below or above all levels.
    """
    forecast_keys = ["model", "cycle_ts", "fhr"]
    upper_air = blocks.where(
        (col("level_hpa") > grids.SURFACE_LEVEL) & col("variable").isin("TMP", "HGT")
    )
    # Repartition by forecast and block so that both aggregations reuse one shuffle and no cell rows are shuffled.
    levels = grids.pivot_variables(
        upper_air.repartition(*forecast_keys, *grids.BLOCK_KEY), ["TMP", "HGT"]
    ).dropna(subset=["TMP", "HGT"])
    levels_bottom_up = sort_array(
        collect_list(struct("level_hpa", "TMP", "HGT")), asc=False
    )
    profiles = levels.groupBy(*forecast_keys, *grids.BLOCK_KEY, *CELL).agg(
        levels_bottom_up.alias("levels")
    )

    first_frozen = array_position(
        transform("levels.TMP", lambda kelvin: kelvin <= FREEZING_K), True
    ).cast("int")
    warm, cold = (get("levels", col("first_frozen") - offset) for offset in (2, 1))
    height_offset = try_divide(
        (cold["HGT"] - warm["HGT"]) * (FREEZING_K - warm["TMP"]),
        cold["TMP"] - warm["TMP"],
    )
    status = (
        when(cold.isNull(), "above").when(warm.isNull(), "below").otherwise("found")
    )
    return profiles.withColumn("first_frozen", first_frozen).select(
        *forecast_keys,
        *CELL,
        *aliased_columns(
            valid_ts=valid_time(), n_levels=size("levels").cast("long"), status=status
        ),
        (warm["HGT"] + height_offset).alias("height_m"),
    )


def compute_temperature_analysis(
    blocks: DataFrame,
    observations: DataFrame,
    influence_km: float = INFLUENCE_RADIUS_KM,
) -> DataFrame:
    """Correct each model's latest surface temperature towards station observations with a single Cressman pass.

    The spatial join uses Earth-centred Cartesian cubes, which avoids a discontinuity at any meridian. Each station's
    departure is replicated to the cubes within its influence radius (at most eight), and each cell joins only its own.
    """
    field_keys = ["model", "valid_ts"]
    cube_keys = ["cube_x", "cube_y", "cube_z"]
    cube_km = 2 * influence_km
    surface = grids.filter_surface_blocks(blocks, "TMP")
    background = materialize(
        grids.get_latest_values(surface).select(
            *field_keys, *CELL, col("value").alias("background_k")
        )
    )

    nearest_cells = inline_structs(
        make_struct(model=m.name, **geo.nearest_cell("lat", "lon", m.cells_per_degree))
        for m in MODELS.values()
    )
    aligned_obs = verification.align_observations(
        observations, surface, ["lat", "lon", "temperature"]
    ).dropna()
    departures = (
        aligned_obs.select("*", nearest_cells)
        .withColumnsRenamed(
            {"forecast_ts": "valid_ts", "lat": "station_lat", "lon": "station_lon"}
        )
        .join(background, [*field_keys, *CELL])
        .withColumn(
            "departure",
            units.to_metric_units("temperature") + FREEZING_K - col("background_k"),
        )
        .where(F.abs("departure") <= MAX_DEPARTURE_K)
        .select(*field_keys, "station_lat", "station_lon", "departure")
    )
    for axis, coordinate in zip(
        cube_keys, geo.cartesian_km("station_lat", "station_lon")
    ):
        departures = departures.withColumn(
            axis,
            explode_overlapping_chunks(coordinate, cube_km, influence_km, influence_km),
        )

    cells = background.withColumns(
        geo.cell_position(*CELL, model_attribute("model", "cells_per_degree"))
    )
    cube_columns = {
        axis: floor(coordinate / cube_km)
        for axis, coordinate in zip(cube_keys, geo.cartesian_km("lat", "lon"))
    }
    distance = col("distance_km")
    weight = when(
        distance < influence_km,
        (influence_km**2 - distance**2) / (influence_km**2 + distance**2),
    )
    correction = try_divide(F.sum(weight * col("departure")), F.sum(weight))
    return (
        cells.withColumns(cube_columns)
        .join(departures, [*field_keys, *cube_keys], "left")
        .withColumn(
            "distance_km",
            geo.great_circle_km("lat", "lon", "station_lat", "station_lon"),
        )
        .groupBy(*field_keys, *cube_keys, *CELL, "background_k")
        .agg(
            *aliased_columns(
                n_stations=count(weight),
                analysis_k=col("background_k") + fill_null(correction, 0.0),
            )
        )
        .drop(*cube_keys)
    )


def compute_wind_exposure(
    cells: DataFrame, blocks: DataFrame, alert_kt: float = RIDGE_ALERT_KT
) -> DataFrame:
    """Compute each terrain cell's maximum orographic lift from GFS winds, and the first gale alert on ridges.

    One forecast cell covers about 800,000 terrain cells. Its winds are collected into an array, one per valid time,
    and replicated to each terrain tile. This avoids both a row per cell and time and a hot join key.
    """
    wind_fields = grids.pivot_variables(
        grids.filter_surface_blocks(blocks, "UGRD", "VGRD", model=GFS), ["UGRD", "VGRD"]
    ).dropna()
    winds = wind_fields.groupBy(*CELL, valid_time().alias("valid_ts")).agg(
        *(max_by(name, "cycle_ts").alias(name) for name in ("UGRD", "VGRD"))
    )
    speed_kt = units.mps_to_knots(geo.magnitude("UGRD", "VGRD"))
    valid_cells = cells.where(is_finite("elev"))
    tile_columns = {**terrain.forecast_cell(), **raster.tile_of(raster.TILE_SIZE)}
    winds_by_tile = (
        valid_cells.select(*aliased_columns(**tile_columns))
        .distinct()
        .join(winds, list(CELL))
        .groupBy(*tile_columns)
    )
    wind_series = winds_by_tile.agg(
        sort_array(collect_list(struct("valid_ts", "UGRD", "VGRD"))).alias("winds"),
        *aliased_columns(
            max_wind_kt=F.max(speed_kt),
            first_gale=F.min(when(speed_kt > alert_kt, col("valid_ts"))),
        ),
    )

    def compute_lift(wind: Column) -> Column:
        return (wind["UGRD"] * expr("e - w") + wind["VGRD"] * expr("n - s")) / (
            2 * terrain.CELL_SIZE_M
        )

    slopes = (
        raster.with_neighbours(valid_cells, col("elev"))
        .dropna(subset=["n", "s", "w", "e"])
        .withColumns(tile_columns)
    )
    with_lifts = slopes.join(wind_series, list(tile_columns)).withColumn(
        "lifts", transform("winds", compute_lift)
    )
    max_lift = array_max("lifts")
    is_ridge = expr("z > greatest(n, s) OR z > greatest(w, e)")
    max_lift_ts = get("winds", array_position("lifts", max_lift).cast("int") - 1)[
        "valid_ts"
    ]
    return with_lifts.select(
        *raster.CELL,
        *aliased_columns(max_lift=max_lift + 0.0, lift_ts=max_lift_ts),
        "max_wind_kt",
        *aliased_columns(is_ridge=is_ridge, alert_ts=when(is_ridge, col("first_gale"))),
    )
