"""Interpolate radar volumes to a constant-altitude grid, keeping echoes aloft separate from those near the ground.

Each cell is the weighted mean of the surrounding gates, using the weights from Cressman, "An Operational Objective
Analysis System" (1959). The radius of influence grows with range, like the beam width, to avoid gaps between distant rays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from windrow.functions import geo
from windrow.functions.columns import evaluate_once, aliased_columns, fill_null
from windrow.functions.numbers import finite, floor_div
from windrow.operators.radar import (
    GRID_CELLS,
    GRID_REACH_M,
    MOMENT_NAMES,
    VOLUME,
    chosen_moments,
    direction,
    range_of,
)
from windrow.workspace import estimate_num_tasks

# Twice the effective Earth radius under standard atmospheric refraction.
EFFECTIVE_DIAMETER_M = 17_000_000.0
SECTOR_DEG = 45.0


@dataclass(frozen=True)
class GridLevel:
    """A height above the radar site, with a radius of influence of ``max(spread * distance, least_radius_m)``."""

    height_m: float = 1000.0
    least_radius_m: float = 500.0
    spread: float = 0.0175

    def __post_init__(self) -> None:
        if self.least_radius_m <= 0 or not 0 <= self.spread < 1:
            raise ValueError(
                "The least radius must be positive, and the spread at least 0 and below 1."
            )

    def radius(self, distance_m: Column) -> Column:
        return greatest(self.spread * distance_m, lit(float(self.least_radius_m)))


def interpolate_to_level(
    rays: DataFrame,
    moments: Sequence[str] = MOMENT_NAMES,
    cells: int = GRID_CELLS,
    reach_m: int = GRID_REACH_M,
    level: GridLevel = GridLevel(),
    sector_deg: float = SECTOR_DEG,
) -> DataFrame:
    """Return one row per volume and grid cell, with a column per moment and the contributing gate count ``n_gates``.

    A gate with a value contributes to a cell if its 3D distance d from the cell centre is less than the cell's radius
    of influence R. Its weight is (R^2 - d^2) / (R^2 + d^2). Gates outside the grid can also contribute. Cells with no
    contributing gates are omitted, and a moment with no values in a cell is null.

    Only rays are shuffled, with the partition count based on the estimated number of cells. The output is
    range-partitioned by station and time, so a volume is never split. Rays are sorted into sectors of ``sector_deg`` so
    that those contributing to the same cells are processed together; the sector size does not affect the result.
    """
    moment_names = [moment.name for moment in chosen_moments(moments)]
    cell_size_m = 2 * reach_m / cells
    first_centre = cell_size_m / 2 - reach_m
    estimated_cells = least(
        F.sum(math.pi * F.pow(col("leeway") / cell_size_m, 2) + 1), lit(cells * cells)
    )
    volume_sizes = (
        _filter_gates_near_level(rays, moments, level)
        .groupBy(*VOLUME)
        .agg(estimated_cells.alias("n_cells"))
    )
    gate_cells = _filter_gates_near_level(
        _partition_by_volume(
            rays, estimate_num_tasks(volume_sizes, col("n_cells")), sector_deg
        ),
        moments,
        level,
    )
    for index_col, axis in (("grid_row", "north"), ("grid_col", "east")):
        min_index = greatest(
            ceil((col(axis) - col("leeway") - first_centre) / cell_size_m), lit(0)
        )
        max_index = least(
            floor((col(axis) + col("leeway") - first_centre) / cell_size_m),
            lit(cells - 1),
        )
        gate_cells = gate_cells.withColumn(
            index_col,
            explode(
                when(
                    min_index <= max_index,
                    sequence(min_index, max_index).cast("array<int>"),
                )
            ),
        )

    north, east = (
        cell_size_m * col(index_col) + first_centre
        for index_col in ("grid_row", "grid_col")
    )
    radius = level.radius(geo.magnitude(east, north))
    offsets = col("east") - east, col("north") - north, col("above")
    squared_distances = aliased_columns(
        limit=radius * radius, distance=sum(offset * offset for offset in offsets)
    )
    weighted = (
        gate_cells.select(
            *VOLUME, "grid_row", "grid_col", *moment_names, *squared_distances
        )
        .where("distance < limit")
        .withColumn("weight", expr("(limit - distance) / (limit + distance)"))
    )
    weighted_means = (
        expr(f"sum(weight * {name}) / sum(IF({name} IS NULL, NULL, weight)) AS {name}")
        for name in moment_names
    )
    return weighted.groupBy(*VOLUME, "grid_row", "grid_col").agg(
        *weighted_means, count("*").alias("n_gates")
    )


def _partition_by_volume(
    rays: DataFrame, num_partitions: int, sector_deg: float
) -> DataFrame:
    """Range-partition rays by volume, sort each volume by sector and drop duplicates."""
    row_number = F.row_number().over(
        Window.partitionBy(*VOLUME, "sector", "ray_no").orderBy(lit(0))
    )
    partitioned = rays.withColumn(
        "sector", floor_div("azimuth_deg", sector_deg)
    ).repartitionByRange(num_partitions, *VOLUME)
    return partitioned.withColumn("copy_no", row_number).where("copy_no = 1")


def _filter_gates_near_level(
    rays: DataFrame, moments: Sequence[str], level: GridLevel
) -> DataFrame:
    """Explode rays into gates, keeping those that have a value and may contribute to a cell.

    ``above`` is the gate's height above the level, and ``leeway`` is its horizontal search radius on the level.
    """
    moment_columns = {
        moment.name: moment.ray_column for moment in chosen_moments(moments)
    }
    n_gates = greatest(
        lit(0),
        *(
            fill_null(array_size(ray_column), 0)
            for ray_column in moment_columns.values()
        ),
    )
    beam_direction = struct(
        *aliased_columns(**direction(), up=sin(radians("elevation_deg")))
    )
    rays_with_direction = rays.where(n_gates > 0).withColumn(
        "aim", evaluate_once(beam_direction)
    )
    range_m = range_of(col("gate")).cast("double")
    height_offset = (
        range_m * col("aim.up")
        + range_m * range_m / EFFECTIVE_DIAMETER_M
        - level.height_m
    )
    # The gate cannot contribute to a cell beyond this range, so this is an upper bound on the radius of influence.
    max_radius = level.radius(F.abs(range_m) / (1 - level.spread)) + 1e-3
    return (
        rays_with_direction.withColumn("gate", explode(sequence(lit(0), n_gates - 1)))
        .where(F.abs(height_offset) < max_radius)
        .select(
            *VOLUME,
            *(
                finite(get(ray_column, "gate").cast("double")).alias(name)
                for name, ray_column in moment_columns.items()
            ),
            *aliased_columns(
                east=range_m * col("aim.east"), north=range_m * col("aim.north")
            ),
            *aliased_columns(
                above=height_offset,
                leeway=sqrt(max_radius * max_radius - height_offset * height_offset),
            ),
        )
        .dropna(how="all", subset=list(moment_columns))
    )
