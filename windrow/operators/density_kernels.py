"""NumPy DBSCAN kernels for a block of query points (``hosts``) and one of candidates (``guests``). Pickled by value."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from windrow.operators.tile_kernels import find_component_roots

PAIRS_AT_ONCE = 1 << 17


def count_neighbours(hosts: pa.Table, guests: pa.Table, reach: float) -> pa.Table:
    """Return each query point with the total ``weight`` of the candidates within the radius ``reach``."""
    weights = guests["weight"].to_numpy()
    totals = np.zeros(len(hosts), np.int64)
    for query_idx, candidate_idx, in_radius in _search_within_radius(
        hosts, guests, reach
    ):
        totals[query_idx] += in_radius @ weights[candidate_idx]
    return hosts.append_column("found", pa.array(totals))


def reach_cells(hosts: pa.Table, guests: pa.Table, reach: float) -> pa.Table:
    """Return query points paired with the cells that have a candidate within the radius ``reach``.

    A non-core point gets one row per such cell. For connected core points, one representative lists all their cells.
    """
    guests = guests.sort_by("cell")
    cells, cell_idx = np.unique(
        np.concatenate([hosts["cell"].to_numpy(), guests["cell"].to_numpy()]),
        return_inverse=True,
    )
    query_cell, candidate_cell = np.split(cell_idx, [len(hosts)])
    pairs = [np.zeros((2, 0), np.int64)]
    for query_idx, candidate_idx, in_radius in _search_within_radius(
        hosts, guests, reach, candidate_cell
    ):
        batch_cells, starts = np.unique(
            candidate_cell[candidate_idx], return_index=True
        )
        is_reachable = np.logical_or.reduceat(in_radius, starts, axis=1)
        query_pos, matched_cell = np.nonzero(
            np.broadcast_to(is_reachable, (len(query_idx), len(batch_cells)))
        )
        pairs.append([query_idx[query_pos], batch_cells[matched_cell]])
    matched_query, matched_cell = np.hstack(pairs)

    is_core = hosts["is_core"].to_numpy()[matched_query]
    root = find_component_roots(
        len(cells),
        np.stack([query_cell[matched_query[is_core]], matched_cell[is_core]]),
    )
    representative = np.full(len(cells), len(hosts))
    np.minimum.at(representative, root[matched_cell[is_core]], matched_query[is_core])
    linked_cells = np.union1d(query_cell[matched_query[is_core]], matched_cell[is_core])
    output_rows = hosts.take(
        np.concatenate([matched_query[~is_core], representative[root[linked_cells]]])
    )
    return output_rows.append_column(
        "found", pa.array(cells[np.concatenate([matched_cell[~is_core], linked_cells])])
    )


def _search_within_radius(
    hosts: pa.Table, guests: pa.Table, reach: float, group_ids: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query indexes, ascending candidate indexes, in-radius mask). A one-row mask applies to all queries.

    The queries' bounding box is bisected repeatedly. A candidate within the radius of the whole box, or of none of it,
    is resolved for all its queries at once, so distances are computed only for pairs about ``reach`` apart. With
    ``group_ids``, one match per group is enough, so the rest of a group is pruned once a member covers the whole box.
    """
    query_xyz, candidate_xyz = (
        np.stack([points[axis].to_numpy() for axis in "xyz"])
        for points in (hosts, guests)
    )
    stack = [(np.arange(len(hosts)), np.arange(len(guests)))] if len(hosts) else []
    while stack:
        query_idx, candidate_idx = stack.pop()
        queries = query_xyz.take(query_idx, axis=1)
        low = queries.min(axis=1, keepdims=True)
        high = queries.max(axis=1, keepdims=True)
        centre = (low + high) / 2
        half_extent = (high - low) / 2
        # Centre the coordinates on the box to keep the dot products small and avoid losing precision.
        queries = queries - centre
        candidates = candidate_xyz.take(candidate_idx, axis=1) - centre
        covers_box = _squared_norm(np.abs(candidates) + half_extent) <= reach * reach
        is_unresolved = ~covers_box & (
            _squared_norm((np.abs(candidates) - half_extent).clip(min=0))
            <= reach * reach
        )
        if len(covering_idx := candidate_idx[covers_box]):
            yield query_idx, covering_idx, np.ones((1, len(covering_idx)), bool)
            if group_ids is not None:
                is_unresolved &= ~np.isin(
                    group_ids[candidate_idx], group_ids[covering_idx]
                )
        candidate_idx, candidates = (
            candidate_idx[is_unresolved],
            candidates[:, is_unresolved],
        )
        if len(query_idx) * len(candidate_idx) > PAIRS_AT_ONCE:
            halves = np.array_split(
                query_idx[np.argsort(queries[half_extent.argmax()])], 2
            )
            stack += [(part, candidate_idx) for part in halves]
        elif len(candidate_idx):
            yield query_idx, candidate_idx, _squared_norm(queries)[
                :, None
            ] + _squared_norm(candidates) - 2 * queries.T @ candidates <= reach * reach


def _squared_norm(offsets: np.ndarray) -> np.ndarray:
    return np.square(offsets).sum(axis=0)
