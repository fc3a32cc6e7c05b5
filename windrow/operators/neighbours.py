"""Exact k-nearest-neighbour (kNN) join on the globe, robust to spatially skewed sites.

An expanding-radius search would pair a point far out at sea with every site on a dense coastline, so this module
uses top-down branch and bound instead. Sites are counted in an octree-style index of nested Earth-centred cubes,
which has no discontinuity at the poles or the antimeridian. At each level, a query point gets an upper bound on the
distance to its k-th nearest site, and cubes beyond that bound are pruned. The cost per point therefore scales with
k and the number of levels, not with the number of sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from windrow.functions import geo
from windrow.functions.columns import aliased_columns
from windrow.functions.geo import AXES
from windrow.functions.numbers import is_finite
from windrow.operators.hot_keys import join_salted
from windrow.workspace import BROADCAST_ROWS, materialize

LEAF_SITES = 32
# Level 0 is a single cube enclosing the globe. Each level divides the side length by four, down to a few millimetres.
GLOBE_KM = 16384.0
LAST_LEVEL = 16
MILLIMETRE_DIGITS = 6
# Pruning tolerance. It exceeds the distance rounding error, so sites that tie for a rank are never pruned.
SLACK_KM = 1e-5

_PLACE = ["_lat", "_lon"]


def join_k_nearest(
    query_points: DataFrame,
    sites: DataFrame,
    site_id_col: str,
    k: int,
    *,
    leaf_sites: int = LEAF_SITES,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join each query point to its ``k`` nearest sites, adding ``site_id_col``, ``distance_km`` and a 1-based ``rank``.

    Both inputs need ``lat`` and ``lon``; rows with non-finite coordinates are dropped, and ``site_id_col`` must be
    unique in ``sites``. Sites are ranked by great-circle distance rounded to millimetres, then by ascending ID. If
    there are fewer than ``k`` sites, each point is joined to all of them. The search runs once per distinct location,
    and the results are joined back with a salted join to avoid skew.

    ``leaf_sites`` is the site count up to which a cube is searched by brute force, and ``broadcast_rows`` is the row
    count up to which a level is broadcast rather than shuffled. Both affect performance only.
    """
    if k < 1:
        raise ValueError("Ask for at least one site.")
    # Among sites with identical coordinates, only the first k by ID can be nearest neighbours.
    colocated_rank = row_number().over(
        Window.partitionBy("lat", "lon").orderBy(site_id_col)
    )
    eligible_df = (
        _filter_valid_coordinates(sites)
        .select(site_id_col, "lat", "lon", colocated_rank.alias("_turn"))
        .where(col("_turn") <= k)
    )
    eligible_df = materialize(
        eligible_df.select(
            site_id_col,
            "lat",
            "lon",
            *aliased_columns(**geo.cartesian_columns("lat", "lon")),
        )
    )
    cubes_df = materialize(_build_octree(eligible_df))
    level_stats_df = cubes_df.groupBy("level").agg(
        *aliased_columns(n_cubes=count("*"), fullest=F.max("n"), n_sites=F.sum("n"))
    )

    def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
        return broadcast(df) if n_rows <= broadcast_rows else df.hint("merge")

    queries_df = _filter_valid_coordinates(query_points).withColumns(
        {"_lat": col("lat"), "_lon": col("lon")}
    )
    candidates_df = (
        queries_df.select(*_PLACE)
        .repartition(*_PLACE)
        .distinct()
        .withColumns(geo.cartesian_columns(*_PLACE))
    )
    candidates_df = candidates_df.withColumn("cube", _cube_index(lit(0)))
    depth = 0
    n_sites = 0
    for depth, n_cubes, max_cube_sites, n_sites in sorted(level_stats_df.collect()):
        child_cubes_df = with_join_hint(cubes_df.where(col("level") == depth), n_cubes)
        candidates_df = _near_enough(
            candidates_df.withColumnRenamed("cube", "outer").join(
                child_cubes_df, "outer"
            ),
            k,
        )
        if max_cube_sites <= max(leaf_sites, k):
            break

    leaves_df = with_join_hint(
        eligible_df.select(
            site_id_col, "lat", "lon", _cube_index(lit(depth)).alias("cube")
        ),
        n_sites,
    )
    distances_df = candidates_df.join(leaves_df, "cube").withColumn(
        "distance_km", geo.great_circle_km(*_PLACE, "lat", "lon")
    )
    rank = row_number().over(
        Window.partitionBy(*_PLACE).orderBy(
            F.round("distance_km", MILLIMETRE_DIGITS), site_id_col
        )
    )
    nearest_df = distances_df.select(
        *_PLACE, site_id_col, "distance_km", rank.alias("rank")
    ).where(col("rank") <= k)
    return join_salted(queries_df, materialize(nearest_df), _PLACE).drop(*_PLACE)


def _filter_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.where(is_finite("lat") & is_finite("lon"))


def _cube_index(level: Column) -> Column:
    side_km = GLOBE_KM / F.pow(lit(4.0), level)
    return struct(
        *(floor((col(axis) + GLOBE_KM / 2) / side_km).alias(axis) for axis in AXES)
    )


def _build_octree(sites: DataFrame) -> DataFrame:
    """Return each non-empty ``cube`` at each level, with its parent (``outer``), site count and site bounding box."""
    level = col("level")
    exploded_df = sites.withColumn("level", explode(sequence(lit(1), lit(LAST_LEVEL))))
    bounding_box = {
        f"{axis}_{suffix}": agg_func(axis)
        for axis in AXES
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    }
    grouped = exploded_df.groupBy(
        "level", *aliased_columns(outer=_cube_index(level - 1), cube=_cube_index(level))
    )
    return grouped.agg(*aliased_columns(n=count("*"), **bounding_box))


def _near_enough(pairs: DataFrame, k: int) -> DataFrame:
    """Prune (location, cube) pairs whose cube cannot contain any of the location's k nearest sites.

    The bounds use Euclidean distance, which orders sites the same way as great-circle distance.
    """
    box_offsets = [
        (col(f"{axis}_min") - col(axis), col(axis) - col(f"{axis}_max"))
        for axis in AXES
    ]
    near_offsets = [
        greatest(below_min, above_max, lit(0.0)) for below_min, above_max in box_offsets
    ]
    far_offsets = [least(below_min, above_max) for below_min, above_max in box_offsets]
    distance_bounds = aliased_columns(
        least=sqrt(sum(d * d for d in near_offsets)),
        most=sqrt(sum(d * d for d in far_offsets)),
    )

    distance_window = Window.partitionBy(*_PLACE).orderBy("most")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        pairs.select(*_PLACE, *AXES, "cube", "n", *distance_bounds)
        .withColumn(
            "n_within",
            F.sum("n").over(distance_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn(
            "proven",
            F.min(when(col("n_within") >= k, col("most"))).over(unbounded_window),
        )
        .where(isnull("proven") | (col("least") <= col("proven") + SLACK_KM))
        .select(*_PLACE, *AXES, "cube")
    )
