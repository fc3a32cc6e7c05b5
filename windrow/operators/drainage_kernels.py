"""NumPy depression-filling kernels that run on one tile or one region's spill graph. Pickled by value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from windrow.operators.tile_kernels import DIRECTIONS, ROW_STRIDE

# Sentinel ID for the terrain's exterior, which outlets drain to. It sorts before every cell ID.
OUTSIDE = -(2**63)
# Added to tile indexes before grouping by powers of four, so that tiles 0 and -1 eventually share a region.
REGION_OFFSET = 0x5555_5555
UNREACHED = 2**62


def spill_graph(tile: pa.Table) -> pa.Table:
    """Build a tile's spill graph: the lowest spill elevations between its boundary cells, its halo and the exterior."""
    cells, elev, own = _deduplicate_cells(tile, "elev", "own")
    src, other, height = _build_spill_edges(elev, own, _find_neighbour_indexes(cells))
    graph = _reduce_graph(
        np.append(cells, OUTSIDE), np.append(~own, False), src, other, height, tile
    )
    return graph.filter(graph["is_open"])


def merge_graphs(edges: pa.Table, tile: int, tiles_per_side: int) -> pa.Table:
    """Merge the spill graphs of a region's subregions into one.

    Each ``cell`` that is no longer on a boundary gets a row with ``is_open`` false. Its water level is the greater of
    that row's ``height`` and the level of ``other``.
    """
    nodes, endpoints = np.unique(
        np.concatenate([edges["cell"].to_numpy(), edges["other"].to_numpy()]),
        return_inverse=True,
    )
    is_halo = np.zeros(len(nodes), bool)
    for name, index in (
        ("tile_row", nodes // ROW_STRIDE),
        ("tile_col", nodes % ROW_STRIDE - ROW_STRIDE // 2),
    ):
        region_idx = (edges[name][0].as_py() + REGION_OFFSET) // tiles_per_side
        is_halo |= (nodes != OUTSIDE) & (
            (index // tile + REGION_OFFSET) // tiles_per_side != region_idx
        )
    return _reduce_graph(
        nodes, is_halo, *endpoints.reshape(2, -1), edges["height"].to_numpy(), edges
    )


def fill_depressions(
    tile: pa.Table, boundary_levels: pa.Table, cell_size_m: float
) -> pa.Table:
    """Fill a tile's depressions given its boundary and halo water levels, and compute its cells' flow directions.

    On flats that extend into another tile (``is_shared``), ``steps`` and the flow direction are provisional.
    """
    cells, elev, own = _deduplicate_cells(tile, "elev", "own")
    neighbours = _find_neighbour_indexes(cells)
    outside_idx = len(cells)
    boundary_edges = (
        np.searchsorted(cells, boundary_levels["cell"].to_numpy()),
        np.full(len(boundary_levels), outside_idx),
        boundary_levels["filled_elev"].to_numpy(),
    )
    edges = map(
        np.concatenate, zip(_build_spill_edges(elev, own, neighbours), boundary_edges)
    )
    filled = _merge_basins(np.arange(outside_idx + 1) == outside_idx, *edges)[1][
        :-1
    ].clip(min=elev)

    distances = cell_size_m * np.sqrt(np.square(DIRECTIONS).sum(axis=1))
    gradients = (filled[:, None] - np.append(filled, np.inf)[neighbours]) / distances
    is_outlet = (neighbours == outside_idx).any(axis=1)
    has_lower_neighbour = gradients.max(axis=1) > 0
    flat_neighbours = np.where(gradients == 0, neighbours, outside_idx)
    steps = _compute_bfs_distances(
        flat_neighbours, np.where(own & (is_outlet | has_lower_neighbour), 0, UNREACHED)
    )
    is_shared = (
        _compute_bfs_distances(flat_neighbours, np.where(own, UNREACHED, 0)) < UNREACHED
    )

    steepest = neighbours[np.arange(outside_idx), gradients.argmax(axis=1)]
    downstream = np.where(
        is_outlet,
        np.arange(outside_idx),
        np.where(
            has_lower_neighbour,
            steepest,
            _pick_neighbour_nearest_exit(flat_neighbours, steps),
        ),
    )
    drainage = _build_drainage_table(
        cells, filled, np.append(cells, OUTSIDE)[downstream], steps, elev
    )
    return drainage.append_column("is_shared", pa.array(is_shared)).filter(own)


def cross_flats(flats: pa.Table, beyond: pa.Table) -> pa.Table:
    """Compute flow directions on a tile's flats, given the ``steps`` to an exit from the halo cells in ``beyond``."""
    columns = ["cell", "filled_elev", "steps"]
    combined = pa.concat_tables(
        [flats.select(columns), beyond.select(columns)], promote_options="default"
    )
    order = np.argsort(combined["cell"].to_numpy())
    cells = combined["cell"].to_numpy()[order]
    filled = combined["filled_elev"].to_numpy()[order]
    neighbours = _find_neighbour_indexes(cells)
    flat_neighbours = np.where(
        np.append(filled, np.nan)[neighbours] == filled[:, None], neighbours, len(cells)
    )
    steps = _compute_bfs_distances(
        flat_neighbours, combined["steps"].fill_null(UNREACHED).to_numpy()[order]
    )

    own = np.argsort(order)[: len(flats)]
    downstream = np.append(cells, OUTSIDE)[
        _pick_neighbour_nearest_exit(flat_neighbours, steps)
    ]
    drains_to = np.where(
        steps[own] == 0, flats["drains_to"].to_numpy(), downstream[own]
    )
    return _build_drainage_table(
        cells[own], filled[own], drains_to, steps[own], flats["elev"].to_numpy()
    )


def _merge_basins(
    is_fixed: np.ndarray, src: np.ndarray, other: np.ndarray, height: np.ndarray
) -> tuple:
    """Merge each basin that has no fixed node across its lowest spill edge, repeating until none can be merged.

    Returns the fixed node that each node drains to, the water level needed to reach it, and the remaining edges between
    fixed nodes in ascending height. A priority queue would select the same edges one at a time; here all basins merge
    in each round, as in Boruvka's algorithm, which at least halves their number.
    """
    order = np.argsort(height, kind="stable")
    nodes = np.arange(len(is_fixed))
    src, other, height = src[order], other[order], height[order]
    basin, level = nodes, np.full(len(nodes), -np.inf)
    while True:
        src, other, height = (values[src != other] for values in (src, other, height))
        lowest_edge = np.full(len(nodes), len(height))
        for endpoint in (src, other):
            np.minimum.at(lowest_edge, endpoint, np.arange(len(height)))
        overflowing = np.flatnonzero(~is_fixed & (lowest_edge < len(height)))
        if not len(overflowing):
            return basin, level, src, other, height
        parent = nodes.copy()
        spill_height = np.full(len(nodes), -np.inf)
        spill_edge = lowest_edge[overflowing]
        parent[overflowing], spill_height[overflowing] = (
            src[spill_edge] + other[spill_edge] - overflowing,
            height[spill_edge],
        )
        parent = np.where(parent[parent] == nodes, np.minimum(parent, nodes), parent)
        while (parent != parent[parent]).any():
            parent = parent[parent]
        basin, level, src, other = (
            parent[basin],
            np.maximum(level, spill_height[basin]),
            parent[src],
            parent[other],
        )


def _reduce_graph(
    nodes: np.ndarray,
    is_halo: np.ndarray,
    src: np.ndarray,
    other: np.ndarray,
    height: np.ndarray,
    input_table: pa.Table,
) -> pa.Table:
    """Contract all nodes except halo nodes, their neighbours and the exterior. Rows get the first tile in ``input_table``."""
    is_fixed = nodes == OUTSIDE
    crosses_boundary = is_halo[src] | is_halo[other]
    is_fixed[src[crosses_boundary]] = is_fixed[other[crosses_boundary]] = True
    basin, level, src, other, height = _merge_basins(is_fixed, src, other, height)
    _, lowest_edges = np.unique(
        np.minimum(src, other) * len(nodes) + np.maximum(src, other), return_index=True
    )
    contracted = np.flatnonzero(~is_fixed)
    is_open = np.arange(len(lowest_edges) + len(contracted)) < len(lowest_edges)
    return pa.table(
        {
            **{
                name: np.full(len(is_open), input_table[name][0].as_py())
                for name in ("tile_row", "tile_col")
            },
            "cell": nodes[np.concatenate([src[lowest_edges], contracted])],
            "other": nodes[np.concatenate([other[lowest_edges], basin[contracted]])],
            "height": np.concatenate([height[lowest_edges], level[contracted]]),
            "is_open": is_open,
        }
    )


def _build_spill_edges(
    elev: np.ndarray, own: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the endpoints and spill height of each edge from an ``own`` cell. Missing neighbours map to the exterior."""
    edge_mask = own[:, None] & (
        (neighbours > np.arange(len(own))[:, None]) | ~np.append(own, False)[neighbours]
    )
    src = np.nonzero(edge_mask)[0]
    other = neighbours[edge_mask]
    return src, other, np.maximum(elev[src], np.append(elev, -np.inf)[other])


def _compute_bfs_distances(
    adjacency: np.ndarray, initial_steps: np.ndarray
) -> np.ndarray:
    """Compute each cell's shortest distance over ``adjacency`` by multi-source BFS, starting from ``initial_steps``."""
    steps = np.append(initial_steps, 0)
    seeds = np.flatnonzero(
        (initial_steps < UNREACHED) & (adjacency < len(adjacency)).any(axis=1)
    )
    seeds = seeds[np.argsort(initial_steps[seeds])]
    seed_depths = initial_steps[seeds]
    n_seeded = 0
    frontier = seeds[:0]
    depth = 0
    while len(frontier) or n_seeded < len(seeds):
        depth = depth + 1 if len(frontier) else seed_depths[n_seeded]
        new_seeds = seeds[n_seeded : np.searchsorted(seed_depths, depth, "right")]
        n_seeded += len(new_seeds)
        neighbours = adjacency[np.concatenate([frontier, new_seeds])].ravel()
        frontier = np.unique(neighbours[steps[neighbours] > depth + 1])
        steps[frontier] = depth + 1
    return steps[:-1]


def _pick_neighbour_nearest_exit(
    flat_neighbours: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    return flat_neighbours[
        np.arange(len(steps)),
        np.append(steps, UNREACHED)[flat_neighbours].argmin(axis=1),
    ]


def _find_neighbour_indexes(cells: np.ndarray) -> np.ndarray:
    """Return the eight neighbour indexes of each ID in the sorted ``cells``, with ``len(cells)`` for a missing one."""
    neighbours = np.empty((len(cells), len(DIRECTIONS)), np.int64)
    padded = np.append(cells, OUTSIDE)
    for i, (row_offset, col_offset) in enumerate(DIRECTIONS):
        neighbour_ids = cells + row_offset * ROW_STRIDE + col_offset
        index = np.searchsorted(cells, neighbour_ids)
        neighbours[:, i] = np.where(padded[index] == neighbour_ids, index, len(cells))
    return neighbours


def _deduplicate_cells(tile: pa.Table, *columns: str) -> tuple[np.ndarray, ...]:
    cells, first_idx = np.unique(tile["cell"].to_numpy(), return_index=True)
    return cells, *(tile[name].to_numpy()[first_idx] for name in columns)


def _build_drainage_table(
    cells: np.ndarray,
    filled: np.ndarray,
    drains_to: np.ndarray,
    steps: np.ndarray,
    elev: np.ndarray,
) -> pa.Table:
    nullable_steps = pa.array(steps, mask=steps == UNREACHED)
    return pa.table(
        {
            "cell": cells,
            "filled_elev": filled,
            "drains_to": drains_to,
            "steps": nullable_steps,
            "elev": elev,
        }
    )
