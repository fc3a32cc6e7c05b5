"""Spatial and temporal joins across station, forecast, radar and satellite data.

Time and distance range joins are rewritten as equi-joins on buckets, followed by the exact filter.
Only the smaller side is replicated to neighbouring buckets; each report belongs to exactly one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    max_by,
    sequence,
    sort_array,
    struct,
)

from windrow.config.feeds import GFS
from windrow.functions import geo, units
from windrow.functions.columns import aliased_columns
from windrow.functions.cycles import valid_time
from windrow.functions.numbers import finite, floor_div, is_finite
from windrow.functions.times import (
    HOUR,
    MINUTE,
    time_bucket,
    bucket_to_timestamp,
    seconds,
    seconds_between,
)
from windrow.operators import grids, radar, satellite
from windrow.operators.grids import CELL
from windrow.operators.overlap import explode_overlapping_chunks
from windrow.operators.reports import REPORT_KEY, get_latest_reports
from windrow.sources.tables import RADAR_RAYS, SATELLITE_TILES

FORECAST_TOLERANCE_SECONDS = 3 * HOUR
SCAN_TOLERANCE_SECONDS = 30 * MINUTE
RADAR_RANGE_KM = 230
INFRARED_BAND = 13


def align_forecasts(
    observations: DataFrame,
    blocks: DataFrame,
    tolerance_seconds: int = FORECAST_TOLERANCE_SECONDS,
) -> DataFrame:
    """As-of join each report to the GFS temperature at its cell, using only cycles started by the report time.

    Among forecasts valid up to ``tolerance_seconds`` before the report, select the latest valid time, breaking
    ties by the latest cycle.
    """
    cell_columns = geo.nearest_cell("lat", "lon", GFS.cells_per_degree)
    report_cells = observations.select(*aliased_columns(model=GFS.name, **cell_columns))
    latest_forecasts = (
        grids.lookup_cell_values(
            blocks.where(col("model") == GFS.name), report_cells, ["TMP"]
        )
        .where(isnotnull("TMP"))
        .groupBy(
            *CELL,
            *aliased_columns(
                forecast_ts=valid_time(), since=greatest(valid_time(), "cycle_ts")
            ),
        )
        .agg(
            F.max("cycle_ts").alias("cycle_ts"),
            *(max_by(name, "cycle_ts").alias(name) for name in ("fhr", "TMP")),
        )
        .withColumn("until", col("forecast_ts") + seconds(tolerance_seconds))
    )
    # Each hourly bucket holds one candidate per valid time within the tolerance, sorted latest first.
    candidate = struct("forecast_ts", "cycle_ts", "fhr", "TMP", "since", "until")
    hourly_candidates = (
        latest_forecasts.withColumn(
            "hour",
            explode(
                sequence(time_bucket("forecast_ts", HOUR), time_bucket("until", HOUR))
            ),
        )
        .groupBy(*CELL, "hour")
        .agg(sort_array(collect_list(candidate), asc=False).alias("candidates"))
    )
    valid_candidates = F.filter(
        "candidates",
        lambda entry: col("valid_ts").between(entry["since"], entry["until"]),
    )
    temperatures = aliased_columns(
        forecast_f=units.kelvin_to_fahrenheit("best.TMP"),
        observed_f=finite("temperature"),
    )
    return (
        get_latest_reports(observations, ["lat", "lon", "temperature"])
        .withColumns({**cell_columns, "hour": time_bucket("valid_ts", HOUR)})
        .join(hourly_candidates, [*CELL, "hour"], "left")
        .withColumn("best", get(valid_candidates, 0))
        .select(*REPORT_KEY, "best.cycle_ts", "best.fhr", *temperatures)
    )


def align_radars(
    observations: DataFrame,
    rays: DataFrame,
    range_km: int = RADAR_RANGE_KM,
    tolerance_seconds: int = SCAN_TOLERANCE_SECONDS,
) -> DataFrame:
    """As-of join each report to the latest scan within the time tolerance from every ``radar`` in range.

    Positions are bucketed into cubes in Earth-centred Cartesian coordinates. A chord is shorter than its arc,
    so the cubes within range of a site (at most eight) contain every report within range of that site.
    """
    cube_km = 2 * range_km
    axes = ("cube_x", "cube_y", "cube_z")
    scan_bucket = time_bucket("scan_ts", tolerance_seconds)
    scans = rays.selectExpr(
        "station AS radar", "scan_ts", "site_lat", "site_lon"
    ).distinct()
    scans = scans.withColumn("slot", explode(array(scan_bucket, scan_bucket + 1)))
    for axis, coordinate in zip(axes, geo.cartesian_km("site_lat", "site_lon")):
        scans = scans.withColumn(
            axis, explode_overlapping_chunks(coordinate, cube_km, range_km, range_km)
        )

    cube_columns = {
        axis: floor_div(coordinate, cube_km)
        for axis, coordinate in zip(axes, geo.cartesian_km("lat", "lon"))
    }
    return (
        get_latest_reports(observations, ["lat", "lon"])
        .dropna(subset=["lat", "lon"])
        .withColumns(
            {**cube_columns, "slot": time_bucket("valid_ts", tolerance_seconds)}
        )
        .join(scans, [*axes, "slot"])
        .where(
            col("scan_ts").between(
                col("valid_ts") - seconds(tolerance_seconds), col("valid_ts")
            )
        )
        .withColumn(
            "distance_km", geo.great_circle_km("lat", "lon", "site_lat", "site_lon")
        )
        .where(col("distance_km") <= range_km)
        .groupBy(*REPORT_KEY, "radar")
        .agg(
            *aliased_columns(
                scan_ts=F.max("scan_ts"), distance_km=max_by("distance_km", "scan_ts")
            )
        )
        .withColumn("age_seconds", seconds_between("scan_ts", "valid_ts"))
    )


def get_infrared_pixels(tiles: DataFrame) -> DataFrame:
    """Return one row per pixel of the infrared band's images, with ``value``, ``lat`` and ``lon``."""
    infrared_tiles = SATELLITE_TILES.once(
        tiles.where(col("path").contains(f"C{INFRARED_BAND:02d}_G"))
    )
    images = satellite.accepted(satellite.pick_images(infrared_tiles))
    infrared = images.where(satellite.is_image_name(col("variable")))
    return satellite.explode_to_pixels(infrared).withColumns(
        geo.cell_position("y", "x", satellite.PIXELS_PER_DEGREE)
    )


def build_analysis_cube(
    observations: DataFrame, rays: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Aggregate station temperature, radar reflectivity and satellite infrared by hour and GFS cell."""
    reports = get_latest_reports(observations, ["lat", "lon", "temperature"])
    gates = radar.reflectivity_points(RADAR_RAYS.once(rays))
    aggregations = {
        "n_reports": count("temperature"),
        "n_gates": count("dbz"),
        "n_pixels": count("value"),
        "mean_temperature": avg("temperature"),
        "max_dbz": F.max("dbz"),
        "mean_infrared": avg("value"),
    }
    return (
        _assign_hour_and_cell(reports, "valid_ts", "temperature")
        .unionByName(
            _assign_hour_and_cell(gates, "scan_ts", "dbz"), allowMissingColumns=True
        )
        .unionByName(
            _assign_hour_and_cell(get_infrared_pixels(tiles), "scan_ts", "value"),
            allowMissingColumns=True,
        )
        .groupBy("hour", *CELL)
        .agg(*aliased_columns(**aggregations))
        .select(
            bucket_to_timestamp("hour", HOUR).alias("hour_ts"), *CELL, *aggregations
        )
    )


def _assign_hour_and_cell(points: DataFrame, ts_col: str, value_col: str) -> DataFrame:
    key_columns = aliased_columns(
        hour=time_bucket(ts_col, HOUR),
        **geo.nearest_cell("lat", "lon", GFS.cells_per_degree),
    )
    return (
        points.where(is_finite(value_col))
        .dropna(subset=["lat", "lon"])
        .select(*key_columns, value_col)
    )
