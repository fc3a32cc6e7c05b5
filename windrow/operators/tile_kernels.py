"""NumPy kernels that run inside Spark tasks, each on the cells of one raster tile.

This module is shipped to the executors with the tasks, so it must not import anything else from the package.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# (row, column) offsets of the eight neighbours, in tie-breaking order.
DIRECTIONS = ((-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1))

# A cell's id is row * ROW_STRIDE + column + ROW_STRIDE / 2, so ids sort in (row, column) order.
ROW_STRIDE = 2**32


def compute_horizons(
    tile: pa.Table, search_radius: int, cell_size_m: float
) -> pa.Table:
    """Compute the horizon angle and sky-view factor of a tile's own cells, excluding its halo."""
    rows, cols, elev, is_own = (
        _column_to_numpy(tile, name) for name in ("row_idx", "col_idx", "elev", "own")
    )
    y = rows - rows.min() + search_radius
    x = cols - cols.min() + search_radius
    width = x.max() + search_radius + 1
    padded_elev = np.full((y.max() + search_radius + 1) * width, -np.inf)
    padded_elev[y * width + x] = elev

    own_indices = (y * width + x)[is_own]
    own_elev = elev[is_own]
    slopes = np.zeros((len(DIRECTIONS), len(own_indices)))
    for max_slope, (dy, dx) in zip(slopes, DIRECTIONS):
        for step in range(1, search_radius + 1):
            rise = padded_elev[own_indices + step * (dy * width + dx)] - own_elev
            np.maximum(
                max_slope, rise / (step * cell_size_m * np.hypot(dy, dx)), out=max_slope
            )
    angles = np.arctan(slopes)
    return pa.table(
        {
            "row_idx": rows[is_own],
            "col_idx": cols[is_own],
            "horizon_deg": np.degrees(angles.max(axis=0)),
            "sky_view": 1 - np.sin(angles).mean(axis=0),
        }
    )


def route_boundary_flow(tile: pa.Table) -> pa.Table:
    """Compute where each boundary cell's flow path exits the tile or terminates, and the outflow at each exit.

    ``target`` is the first cell outside the tile if the path exits, and the path's sink otherwise.
    """
    cell, drains_to, weight = (
        _column_to_numpy(tile, name) for name in ("cell", "drains_to", "weight")
    )
    path_end, steps, flow = _trace_flow_paths(cell, drains_to, weight)
    exits_tile = drains_to[path_end] != cell[path_end]
    routes = {
        "cell": cell,
        "target": drains_to[path_end],
        "is_open": exits_tile,
        "steps": steps + exits_tile,
        "outflow": pa.array(flow, mask=~(exits_tile & (steps == 0))),
    }
    return pa.table(routes).filter(tile["on_rim"])


def accumulate_tile_flow(
    tile: pa.Table, boundary: pa.Table, passthrough_columns: Sequence[str]
) -> pa.Table:
    """Compute each cell's accumulated flow, sink and distance to it from the boundary cells' inflow, sink and distance."""
    cell, drains_to, weight = (
        _column_to_numpy(tile, name) for name in ("cell", "drains_to", "weight")
    )
    weight = weight.copy()
    sink = cell.copy()
    remaining_steps = np.zeros_like(cell)
    if boundary.num_rows:
        boundary_indices, _ = _lookup_indices(cell, _column_to_numpy(boundary, "cell"))
        weight[boundary_indices] += _column_to_numpy(boundary, "inflow")
        sink[boundary_indices], remaining_steps[boundary_indices] = _column_to_numpy(
            boundary, "target"
        ), _column_to_numpy(boundary, "steps")
    path_end, steps, flow = _trace_flow_paths(cell, drains_to, weight)
    passthrough = {name: tile[name] for name in passthrough_columns}
    return pa.table(
        {
            "cell": cell,
            "flow": flow,
            "sink": sink[path_end],
            "n_steps": steps + remaining_steps[path_end],
            **passthrough,
        }
    )


def label_connected_cells(tile: pa.Table, wrap_width: int | None) -> pa.Table:
    """Add a ``label`` column with the minimum cell id of each row's connected component within the tile."""
    cells, first_indices, inverse_indices = np.unique(
        _column_to_numpy(tile, "cell"), return_index=True, return_inverse=True
    )
    cols = _column_to_numpy(tile, "col_idx")[first_indices].astype(np.int64)
    edges = []
    for dy, dx in DIRECTIONS[4:]:
        col_offset = (cols + dx) % wrap_width - cols if wrap_width else dx
        neighbour, found = _lookup_indices(cells, cells + dy * ROW_STRIDE + col_offset)
        edges.append(np.stack([np.flatnonzero(found), neighbour[found]]))
    root = find_component_roots(len(cells), np.concatenate(edges, axis=1))
    return tile.append_column("label", pa.array(cells[root][inverse_indices]))


def find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component. ``edges`` holds one node pair per column."""
    root = np.arange(n_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _trace_flow_paths(
    cell: np.ndarray, drains_to: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per cell, the index of its flow path's last cell in the tile, the steps to it, and the accumulated flow.

    Uses pointer jumping: each iteration doubles the distance covered, so a path of n cells takes log2(n) iterations.
    """
    downstream, found = _lookup_indices(cell, drains_to)
    active = found & (drains_to != cell)
    path_end = np.where(active, downstream, np.arange(len(cell)))
    steps, flow = active.astype(np.int64), weight
    while active.any():
        flow = flow + np.bincount(path_end[active], flow[active], len(cell))
        steps = steps + steps[path_end]
        active = active & active[path_end]
        path_end = path_end[path_end]
    return path_end, steps, flow


def _lookup_indices(
    ids: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query id in ``ids``, which must be unique, and a mask of which ones were found."""
    order = np.argsort(ids)
    index = order[np.searchsorted(ids[order], query_ids).clip(max=len(ids) - 1)]
    return index, ids[index] == query_ids


def _column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()
