"""DBSCAN clustering of geographic points (Ester et al., "A Density-Based Algorithm for Discovering Clusters in
Large Spatial Databases with Noise", 1996), without materializing neighbour pairs.

1. Points with identical coordinates are deduplicated into one weighted location.
2. Space is partitioned into cubic tiles. A radius join counts the neighbours of a tile's query points among the
   candidates in the tile and its halo. Dense tiles are split into blocks, and each block pair is processed separately.
3. All points in a small enough grid *cell* are neighbours (Gan and Tao, "DBSCAN Revisited", 2015), so clusters are
   unions of cells. A second radius join, against core locations, yields the cell edges for connected components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
)

from windrow.functions import geo
from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.geo import AXES
from windrow.functions.numbers import floor_div, is_finite
from windrow.operators import density_kernels, graphs, tile_kernels
from windrow.operators.hot_keys import join_salted
from windrow.operators.overlap import explode_overlapping_chunks
from windrow.workspace import broadcast_if_small, materialize

cloudpickle.register_pickle_by_value(density_kernels)
cloudpickle.register_pickle_by_value(tile_kernels)

TILE_RADII = 16
POINTS_PER_BLOCK = 16_384
# Bits per axis in a cube ID, enough to index cells at the minimum radius.
_AXIS_BITS = 21
MIN_RADIUS_KM = 0.02


def cluster(
    points: DataFrame,
    name: Sequence[str],
    radius_km: float,
    min_points: int,
    keys: Sequence[str] = (),
    *,
    tile_radii: float = TILE_RADII,
    block_spots: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Run DBSCAN and add ``n_neighbours``, ``role`` and ``cluster`` to points identified by the ``name`` columns.

    Points with the same ``keys``, which must not be null, are neighbours if their ``lat``/``lon`` positions are at most
    ``radius_km`` apart; a point counts as its own neighbour. A point is ``core`` if it has at least ``min_points``
    neighbours, otherwise ``border`` if any neighbour is core, otherwise ``noise``. A cluster's label is the smallest
    ID among its core points. A border point takes the smallest adjacent label and never merges clusters; noise has a
    null cluster. Points with non-finite coordinates are dropped.

    ``tile_radii`` (the tile side, in radii) and ``block_spots`` (which bounds task memory) do not affect the result.
    """
    if not MIN_RADIUS_KM <= radius_km <= geo.EARTH_RADIUS_KM:
        raise ValueError(
            f"The radius must be from {MIN_RADIUS_KM} to {geo.EARTH_RADIUS_KM} km."
        )
    location_keys = [*keys, "lat", "lon"]
    cell_keys = [*keys, "cell"]
    chord_radius = geo.chord_km(radius_km)
    points = materialize(points.where(is_finite("lat") & is_finite("lon")))
    weighted = points.groupBy(*location_keys).agg(
        *aliased_columns(weight=count("*"), first=F.min(struct(*name)))
    )
    # Size the cells so that their diagonal is just under the search radius.
    cell_id = _encode_cube_id(
        [floor_div(axis, 0.999 * chord_radius / math.sqrt(3)) for axis in AXES]
    )
    locations = materialize(
        weighted.withColumns(geo.cartesian_columns("lat", "lon")).withColumn(
            "cell", cell_id
        )
    )
    radius_join = _TiledRadiusJoin(
        locations, keys, chord_radius, tile_radii * chord_radius, block_spots
    )

    partial_counts = radius_join.meet(
        locations,
        locations.select(*keys, *AXES, "weight"),
        density_kernels.count_neighbours,
    )
    neighbour_counts = partial_counts.groupBy(*locations.columns).agg(
        F.sum("found").alias("n_neighbours")
    )
    neighbour_counts = materialize(
        neighbour_counts.withColumn("is_core", col("n_neighbours") >= min_points)
    )
    core = neighbour_counts.where("is_core")
    queries = neighbour_counts.select(*location_keys, *AXES, "cell", "is_core")
    reachable_cells = materialize(
        radius_join.meet(
            queries, core.select(*cell_keys, *AXES), density_kernels.reach_cells
        )
    )

    clusters = materialize(
        _assign_cell_clusters(core, reachable_cells.where("is_core"), keys)
    )
    location_cells = core.select(*location_keys, "cell").union(
        reachable_cells.where("NOT is_core").select(*location_keys, "found")
    )
    assignments = (
        location_cells.join(clusters, cell_keys)
        .groupBy(*location_keys)
        .agg(F.min("cluster").alias("cluster"))
    )
    role = (
        when(col("is_core"), "core")
        .when(isnotnull("cluster"), "border")
        .otherwise("noise")
    )
    labels = neighbour_counts.join(assignments, location_keys, "left").select(
        *location_keys, "n_neighbours", role.alias("role"), "cluster"
    )
    return join_salted(points, materialize(labels), location_keys)


class _TiledRadiusJoin:
    """Spatial join that cogroups each query point with every candidate within the radius exactly once."""

    def __init__(
        self,
        locations: DataFrame,
        keys: Sequence[str],
        radius: float,
        tile_size: float,
        block_spots: int,
    ):
        self.tile = [*keys, "tile"]
        self.reach = radius
        self.side = tile_size
        block_counts = (
            self._visiting(locations)
            .groupBy(*self.tile)
            .agg(ceil(count("*") / block_spots).alias("n_blocks"))
        )
        self.crowded = broadcast_if_small(block_counts.where("n_blocks > 1"))

    def meet(
        self, queries: DataFrame, candidates: DataFrame, kernel: Callable[..., pa.Table]
    ) -> DataFrame:
        """Apply ``kernel`` to each pair of query and candidate blocks, returning query rows with its ``found`` column."""
        tiled_queries = queries.withColumn(
            "tile", _encode_cube_id([floor_div(axis, self.side) for axis in AXES])
        )
        group_keys = [*self.tile, "host_block", "guest_block"]
        columns = queries.columns
        radius = self.reach
        query_groups = self._dealt(tiled_queries, "host_block", "guest_block").groupBy(
            *group_keys
        )
        candidate_blocks = self._dealt(
            self._visiting(candidates), "guest_block", "host_block"
        ).toDF(*candidates.columns, *group_keys[-3:])
        return query_groups.cogroup(candidate_blocks.groupBy(*group_keys)).applyInArrow(
            lambda left, right: kernel(left.select(columns), right, radius),
            queries.schema.toNullable().add("found", "long"),
        )

    def _visiting(self, locations: DataFrame) -> DataFrame:
        replicated = locations
        for axis in AXES:
            replicated = replicated.withColumn(
                f"tile_{axis}",
                explode_overlapping_chunks(axis, self.side, self.reach, self.reach),
            )
        return replicated.select(
            *locations.columns,
            _encode_cube_id([col(f"tile_{axis}") for axis in AXES]).alias("tile"),
        )

    def _dealt(
        self, locations: DataFrame, hashed_block_col: str, exploded_block_col: str
    ) -> DataFrame:
        n_blocks = fill_null("n_blocks", 1).cast("int")
        return (
            locations.join(self.crowded, self.tile, "left")
            .withColumn(hashed_block_col, pmod(F.hash(*AXES), n_blocks))
            .withColumn(exploded_block_col, explode(sequence(lit(0), n_blocks - 1)))
            .select(*locations.columns, "host_block", "guest_block")
        )


def _encode_cube_id(indexes: Sequence[Column]) -> Column:
    return sum(
        shiftleft(index + (1 << _AXIS_BITS - 1), i * _AXIS_BITS)
        for i, index in enumerate(indexes)
    )


def _assign_cell_clusters(
    core: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign a ``cluster`` to each ``cell`` that contains a core location, given edges from ``cell`` to ``found``."""
    endpoints = aliased_columns(
        node=greatest("cell", "found"), parent=least("cell", "found")
    )
    components = graphs.connected_components(
        edges.where("cell != found").select(*keys, *endpoints), keys
    )
    cells = (
        core.groupBy(*keys, "cell")
        .agg(F.min("first").alias("first"))
        .join(components.withColumnRenamed("node", "cell"), [*keys, "cell"], "left")
        .withColumn("root", coalesce("parent", "cell"))
    )
    labels = cells.groupBy(*keys, "root").agg(F.min("first").alias("cluster"))
    return cells.join(labels, [*keys, "root"]).select(*keys, "cell", "cluster")
