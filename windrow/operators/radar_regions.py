"""Summarise the latest radar echoes in bounding boxes (``request_id``, ``ts``, ``west``, ``south``, ``east``, ``north``).

To avoid a cross join between boxes and gates, the spatial join prunes candidates in three steps:

1. Find the radars in range of each box, using a grid whose cell size matches the box, and take their latest volumes.
   Only those volumes are exploded, and a box shared by many requests is evaluated once per volume.
2. Group each volume's gates into small patches and keep those that overlap the box.
3. Test individual gates only in patches that cross the box boundary. Fully contained patches use their aggregates.

Steps 2 and 3 run in the partition that holds the volume's rays, so neither patches nor gates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    radians,
    sequence,
    size,
    struct,
    when,
)

from windrow.functions import geo
from windrow.functions.columns import ColumnOrName, aliased_columns, fill_null
from windrow.functions.numbers import clamp, floor_div
from windrow.operators import radar
from windrow.operators.asof import join_asof_timestamp
from windrow.operators.hot_keys import join_salted
from windrow.operators.radar import VOLUME
from windrow.workspace import materialize, estimate_num_tasks

EDGES = ("west", "south", "east", "north")
PATCHES_PER_DEGREE = 4
# Distinct boxes per salt bucket (``share``). A volume is replicated per bucket, which spreads hot volumes across tasks.
BOXES_PER_SHARE = 1000

# A search cell at level k is 2^k patches wide, ranging from 0.5 to 128 degrees.
_LEVELS = (1, 3, 5, 7, 9)
_SHARE = [*VOLUME, "share"]
_SEARCH_CELL = ["level", "cell_y", "cell_x"]
_MEASURED = ("lat", "lon", "dbz")
# Every ray crosses the patch containing the radar site. Batching rays limits the size of that patch's gate array.
_RAYS_PER_BUNDLE = 1000


def summarise_regions(boxes: DataFrame, rays: DataFrame) -> DataFrame:
    """Return each box's gate count, dBZ range and latest scan time, using each radar's latest volume as of ``ts``."""
    nearby_radars = _join_nearby_radars(boxes, rays)
    request_volumes = materialize(
        join_asof_timestamp(nearby_radars, rays, ["station"], "ts", "scan_ts").where(
            isnotnull("scan_ts")
        )
    )
    box_volumes = request_volumes.select(*EDGES, *VOLUME).distinct()
    request_stats = (
        join_salted(
            request_volumes,
            _aggregate_gates_in_boxes(
                box_volumes, rays.drop("velocity", "spectrum_width")
            ),
            box_volumes.columns,
        )
        .groupBy("request_id")
        .agg(
            *aliased_columns(n_radars=count("*"), latest_scan=F.max("scan_ts")),
            *_gate_summary_aggregates(),
        )
    )
    return boxes.join(request_stats, "request_id", "left").select(
        "request_id",
        *(fill_null(name, 0).alias(name) for name in ("n_radars", "n_gates")),
        "min_dbz",
        "max_dbz",
        "latest_scan",
        when(isnull("n_gates"), "unavailable").otherwise("available").alias("status"),
    )


def _aggregate_gates_in_boxes(box_volumes: DataFrame, rays: DataFrame) -> DataFrame:
    """Return the gate count and dBZ range for each box and volume, omitting pairs with no gates."""
    n_salt_buckets = ceil(count("*") / BOXES_PER_SHARE).cast("int").alias("n_shares")
    volumes = materialize(box_volumes.groupBy(*VOLUME).agg(n_salt_buckets))
    salted_boxes = box_volumes.join(volumes, list(VOLUME)).withColumn(
        "share", pmod(F.hash(*EDGES), col("n_shares"))
    )
    replicated_rays = rays.join(volumes, list(VOLUME)).withColumn(
        "share", explode(sequence(lit(0), col("n_shares") - 1))
    )
    num_partitions = estimate_num_tasks(replicated_rays, array_size("reflectivity"))
    patches = _group_into_patches(
        replicated_rays.repartition(num_partitions, *_SHARE).dropDuplicates(
            [*_SHARE, "ray_no"]
        )
    )

    overlaps = expr(
        "max_lon >= west AND min_lon <= east AND max_lat >= south AND min_lat <= north"
    )
    is_contained = expr(
        "min_lon >= west AND max_lon <= east AND min_lat >= south AND max_lat <= north"
    )
    # Force a shuffle hash join: Spark estimates the patches' size from the source rays and might wrongly broadcast them.
    overlapping = patches.join(
        salted_boxes.repartition(num_partitions, *_SHARE).hint("shuffle_hash"), _SHARE
    ).where(overlaps)
    exploded = overlapping.withColumn(
        "gate", explode_outer(when(~is_contained, col("gates")))
    )
    matched = exploded.where(
        "gate IS NULL OR gate.lon BETWEEN west AND east AND gate.lat BETWEEN south AND north"
    )
    metrics = {name: coalesce("gate.dbz", name) for name in ("min_dbz", "max_dbz")}
    metrics["n_gates"] = when(isnull("gate"), col("n_gates")).otherwise(1)
    return (
        matched.withColumns(metrics)
        .groupBy(*EDGES, *_SHARE)
        .agg(*_gate_summary_aggregates())
        .drop("share")
    )


def _group_into_patches(rays: DataFrame) -> DataFrame:
    """Group echoes by patch into a ``gates`` array, with its size and its min/max latitude, longitude and dBZ."""
    patch_key = aliased_columns(
        patch_y=_patch_index("lat"),
        patch_x=_patch_index("lon"),
        bundle=floor_div("ray_no", _RAYS_PER_BUNDLE),
    )
    echoes = radar.reflectivity_points(rays, carried=["share", "ray_no"])
    patches = echoes.groupBy(*_SHARE, *patch_key).agg(
        collect_list(struct(*_MEASURED)).alias("gates")
    )
    min_columns = (
        array_min(f"gates.{name}").alias(f"min_{name}") for name in _MEASURED
    )
    max_columns = (
        array_max(f"gates.{name}").alias(f"max_{name}") for name in _MEASURED
    )
    return patches.select(
        *_SHARE, "gates", size("gates").alias("n_gates"), *min_columns, *max_columns
    )


def _gate_summary_aggregates() -> list[Column]:
    """Return aggregates that merge the counts and dBZ ranges of individual gates or partial summaries."""
    return aliased_columns(
        n_gates=F.sum("n_gates"), min_dbz=F.min("min_dbz"), max_dbz=F.max("max_dbz")
    )


def _join_nearby_radars(boxes: DataFrame, rays: DataFrame) -> DataFrame:
    """Join each box to every ``station`` whose longest ray could reach a search cell that the box intersects."""
    ray_length_m = F.abs(col("first_gate_m") * 1.0) + F.abs(
        col("gate_spacing_m") * 1.0
    ) * array_size("reflectivity")
    lat_radius = ray_length_m / geo.METRES_PER_DEGREE
    lon_radius = least(lat_radius / F.abs(cos(radians("site_lat"))), lit(180.0))
    site_key = aliased_columns(
        site_y=floor("site_lat"), site_x=floor(geo.wrap_longitude("site_lon"))
    )
    sites = (
        rays.where(lat_radius.isNotNull())
        .groupBy("station", *site_key)
        .agg(*aliased_columns(north=F.max(lat_radius), east=F.max(lon_radius)))
    )

    def explode_patch_range(site_col: str, radius_col: str) -> Column:
        bounds = col(site_col) - least(radius_col, lit(360.0)), col(
            site_col
        ) + 1 + least(radius_col, lit(360.0))
        return explode(
            sequence(
                *(floor(bound * PATCHES_PER_DEGREE).cast("int") for bound in bounds)
            )
        )

    site_patches = sites.withColumn(
        "y", explode_patch_range("site_y", "north")
    ).withColumn("x", explode_patch_range("site_x", "east"))
    lat = col("y") / PATCHES_PER_DEGREE
    lon = geo.wrap_longitude(col("x") / PATCHES_PER_DEGREE)
    covered_cells = _explode_patch_cells(
        site_patches.withColumns(
            {"patch_y": _patch_index(lat), "patch_x": _patch_index(lon)}
        )
    )
    radar_cells = covered_cells.select("station", *_SEARCH_CELL).distinct()
    box_stations = (
        _explode_box_cells(boxes.select(*EDGES).distinct())
        .join(radar_cells, _SEARCH_CELL)
        .select(*EDGES, "station")
        .distinct()
    )
    return join_salted(boxes.select("request_id", "ts", *EDGES), box_stations, EDGES)


def _explode_patch_cells(patches: DataFrame) -> DataFrame:
    """Explode each patch into one row per level, with the search cell that contains it."""
    patch_levels = patches.withColumn("level", explode(lit(list(_LEVELS))))
    return patch_levels.withColumns(
        {
            "cell_y": _search_cell_index(col("patch_y")),
            "cell_x": _search_cell_index(col("patch_x")),
        }
    )


def _explode_box_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into the few search cells it intersects at the level that matches its size."""
    west, south, east, north = map(_patch_index, EDGES)
    extent = greatest(east - west, north - south)
    search_level = coalesce(
        *(when(extent <= 2 * 2**level, level) for level in _LEVELS[:-1]),
        lit(_LEVELS[-1]),
    )
    return (
        boxes.where("west <= east AND south <= north")
        .withColumn("level", search_level)
        .withColumn(
            "cell_y",
            explode(sequence(_search_cell_index(south), _search_cell_index(north))),
        )
        .withColumn(
            "cell_x",
            explode(sequence(_search_cell_index(west), _search_cell_index(east))),
        )
    )


def _patch_index(degrees: ColumnOrName) -> Column:
    """Return the patch index of a coordinate, clamped to [-180, 180] degrees to limit how many cells a box can span."""
    return floor(clamp(degrees, -180.0, 180.0) * PATCHES_PER_DEGREE).cast("int")


def _search_cell_index(patch_index: Column) -> Column:
    return call_function("shiftright", patch_index, col("level"))
