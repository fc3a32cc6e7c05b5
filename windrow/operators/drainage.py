"""Depression filling and flow routing for terrain, so that flow paths do not end in pits.

Implements the tiled algorithm of Barnes, "Parallel Priority-Flood depression filling for trillion cell digital
elevation models" (2016), without its centralized step. Each tile is reduced to a *spill graph* of the spill elevations
between its boundary cells and the terrain's exterior. Adjacent graphs are merged and reduced hierarchically until no
boundary remains, and the water levels are then propagated back down. Each task holds one tile or the boundaries of
sixteen regions. The tile size ``tile`` does not affect the result.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, nullif

from windrow.functions.columns import aliased_columns
from windrow.functions.numbers import floor_div, is_finite
from windrow.operators import drainage_kernels, raster, terrain
from windrow.operators.drainage_kernels import OUTSIDE, REGION_OFFSET
from windrow.operators.raster import CELL, TILE, TILE_SIZE, cell_id, col_of, row_of
from windrow.sources.stores import create_empty_df
from windrow.workspace import materialize, materialize_and_count

cloudpickle.register_pickle_by_value(drainage_kernels)

REGIONS_PER_SIDE = 4
_SPILL_GRAPH_SCHEMA = "tile_row bigint, tile_col bigint, cell bigint, other bigint, height double, is_open boolean"
_DRAINAGE_SCHEMA = "cell bigint, filled_elev double, drains_to bigint, steps bigint"


def drain(
    cells: DataFrame, cell_size_m: float = terrain.CELL_SIZE_M, tile: int = TILE_SIZE
) -> DataFrame:
    """Compute ``filled_elev``, ``pond_depth`` and the downstream neighbour of each distinct cell with a finite ``elev``.

    Water leaves the terrain at *outlets*: cells with fewer than eight neighbours, which have no downstream cell. Each
    cell is filled to the lowest elevation at which it has a path to an outlet. It drains by steepest descent or, on a
    flat, to the neighbour fewest steps from the flat's nearest exit. Ties are broken by the smallest (row, column).
    """
    cells_with_halo = raster.with_halo(cells.where(is_finite("elev")), tile, 1)
    tiles = cells_with_halo.select(
        *TILE, *aliased_columns(cell=cell_id(), elev=col("elev").cast("double")), "own"
    ).groupBy(*TILE)
    filled = tiles.cogroup(
        _replicate_to_adjacent_tiles(
            _compute_boundary_levels(tiles, tile), tile
        ).groupBy(*TILE)
    ).applyInArrow(
        lambda tile_cells, boundary_levels: drainage_kernels.fill_depressions(
            tile_cells, boundary_levels, cell_size_m
        ),
        f"{_DRAINAGE_SCHEMA}, elev double, is_shared boolean",
    )
    filled, n_unresolved = materialize_and_count(
        filled, expr("is_shared AND steps IS DISTINCT FROM 0")
    )
    if n_unresolved:
        resolved_flats = _drain_cross_tile_flats(filled.where("is_shared"), tile)
        filled = (
            filled.where("NOT is_shared").drop("is_shared").unionByName(resolved_flats)
        )
    downstream = nullif("drains_to", "cell")
    return filled.select(
        *aliased_columns(row_idx=row_of("cell"), col_idx=col_of("cell")),
        "filled_elev",
        *aliased_columns(
            pond_depth=col("filled_elev") - col("elev"),
            to_row_idx=row_of(downstream),
            to_col_idx=col_of(downstream),
        ),
    )


def _compute_boundary_levels(tiles: GroupedData, tile: int) -> DataFrame:
    """Compute ``filled_elev`` for every ``cell`` that has a neighbour in another tile."""
    is_open = col("is_open")
    graph, n_open = materialize_and_count(
        tiles.applyInArrow(drainage_kernels.spill_graph, _SPILL_GRAPH_SCHEMA), is_open
    )
    resolved_by_round, tiles_per_side = [], 1
    while n_open:
        tiles_per_side *= REGIONS_PER_SIDE
        graph, n_open = materialize_and_count(
            _merge_regions(graph.where(is_open), tile, tiles_per_side), is_open
        )
        resolved_by_round.append(graph.where(~is_open))

    levels = create_empty_df(graph.sparkSession, "cell bigint, filled_elev double")
    for edges in reversed(resolved_by_round):
        exterior_edges = edges.where(col("other") == OUTSIDE).select("cell", "height")
        interior_edges = edges.where(col("other") != OUTSIDE).join(
            levels.toDF("other", "beyond"), "other"
        )
        levels = levels.union(
            materialize(
                exterior_edges.union(
                    interior_edges.select("cell", greatest("height", "beyond"))
                )
            )
        )
    return levels


def _merge_regions(graph: DataFrame, tile: int, tiles_per_side: int) -> DataFrame:
    region_columns = {
        f"region_{i}": floor_div(col(index) + REGION_OFFSET, tiles_per_side)
        for i, index in enumerate(TILE)
    }
    regions = graph.withColumns(region_columns).groupBy(*region_columns)
    return regions.applyInArrow(
        lambda edges: drainage_kernels.merge_graphs(edges, tile, tiles_per_side),
        _SPILL_GRAPH_SCHEMA,
    )


def _drain_cross_tile_flats(flats: DataFrame, tile: int) -> DataFrame:
    """Resolve flow directions on flats that span multiple tiles.

    Tiles exchange their boundary cells' distances to an exit (``steps``) until convergence. This takes one iteration
    per tile boundary on the longest path across a flat, and each iteration processes only the tiles with updates.
    """
    flats = flats.withColumns(raster.tile_of(tile, row_of("cell"), col_of("cell")))

    def propagate_distances(cells: DataFrame, halo: DataFrame) -> DataFrame:
        cogrouped = cells.groupBy(*TILE).cogroup(halo.groupBy(*TILE))
        return cogrouped.applyInArrow(
            drainage_kernels.cross_flats, f"{_DRAINAGE_SCHEMA}, elev double"
        )

    def get_halo_distances(cells: DataFrame) -> DataFrame:
        reached = cells.where(isnotnull("steps")).select("cell", "filled_elev", "steps")
        return _replicate_to_adjacent_tiles(reached, tile).where("NOT own").drop("own")

    halo, n_updated = materialize_and_count(
        get_halo_distances(flats).withColumn("is_news", lit(True)), col("is_news")
    )
    while n_updated:
        active_tiles = halo.where("is_news").select(*TILE).distinct()
        propagated = propagate_distances(
            *(df.join(active_tiles, list(TILE), "left_semi") for df in (flats, halo))
        )
        combined = get_halo_distances(propagated).unionByName(
            halo.withColumn("known", col("steps")), allowMissingColumns=True
        )
        distance_aggs = aliased_columns(
            steps=F.min("steps"), is_news=~F.min("steps").eqNullSafe(F.min("known"))
        )
        halo, n_updated = materialize_and_count(
            combined.groupBy(*TILE, "cell", "filled_elev").agg(*distance_aggs),
            col("is_news"),
        )
    return propagate_distances(flats, halo)


def _replicate_to_adjacent_tiles(df: DataFrame, tile: int) -> DataFrame:
    """Emit each row once for the tile containing its ``cell`` (flagged ``own``) and once per tile the cell borders."""
    with_indexes = df.withColumns(
        {"row_idx": row_of("cell"), "col_idx": col_of("cell")}
    )
    return raster.with_halo(with_indexes, tile, 1).drop(*CELL)
