"""Single-machine reference implementations of the spatial operators, written for clarity rather than speed."""

from __future__ import annotations

import heapq
import math
from collections import Counter, deque
from itertools import product

Position = tuple[float, float]


def distance_km(point_a: Position, point_b: Position) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def find_nearest_neighbours(
    queries: list[Position], sites: list[Position], k: int
) -> list[tuple]:
    """Return (query index, rank, site index, distance) for each query's k nearest sites, using a full sort."""
    results = []
    for query_idx, query in enumerate(queries):
        distances = [distance_km(query, site) for site in sites]
        order = sorted(
            range(len(sites)),
            key=[round(distance, 6) for distance in distances].__getitem__,
        )
        results += [
            (query_idx, rank, site_idx, distances[site_idx])
            for rank, site_idx in enumerate(order[:k], 1)
        ]
    return results


def dbscan(points: list[Position], radius_km: float, min_points: int) -> list[tuple]:
    """Return (point index, neighbour count, role, cluster id) for each point.

    Clusters are expanded one at a time, each from its lowest-indexed core point.
    """
    neighbours = [
        [i for i, other in enumerate(points) if distance_km(point, other) <= radius_km]
        for point in points
    ]
    is_core = [len(indices) >= min_points for indices in neighbours]
    cluster_ids = {}
    for seed in range(len(points)):
        stack = [seed] if is_core[seed] else []
        while stack:
            if (point := stack.pop()) not in cluster_ids:
                cluster_ids[point] = seed
                stack += neighbours[point] if is_core[point] else []
    roles = [
        "core" if is_core[i] else "border" if i in cluster_ids else "noise"
        for i in range(len(points))
    ]
    return [
        (i, len(neighbours[i]), role, cluster_ids.get(i))
        for i, role in enumerate(roles)
    ]


def priority_flood_drainage(elev: dict[tuple[int, int], float]) -> list[tuple]:
    """Return the depression-filled drainage rows, using a single-heap Priority-Flood seeded from the outlets."""
    offsets = [offset for offset in product((-1, 0, 1), repeat=2) if any(offset)]
    neighbours = {
        (y, x): [(y + dy, x + dx) for dy, dx in offsets if (y + dy, x + dx) in elev]
        for y, x in elev
    }
    filled = {cell: elev[cell] for cell in elev if len(neighbours[cell]) < 8}
    outlets = set(filled)
    heap = sorted((height, cell) for cell, height in filled.items())
    while heap:
        height, cell = heapq.heappop(heap)
        for other in neighbours[cell]:
            if other not in filled:
                filled[other] = max(height, elev[other])
                heapq.heappush(heap, (filled[other], other))

    downslope = {
        cell: [other for other in neighbours[cell] if filled[other] < filled[cell]]
        for cell in elev
    }
    flat_neighbours = {
        cell: [other for other in neighbours[cell] if filled[other] == filled[cell]]
        for cell in elev
    }
    exit_distance = {cell: 0 for cell in elev if cell in outlets or downslope[cell]}
    queue = deque(exit_distance)
    while queue:
        for other in flat_neighbours[cell := queue.popleft()]:
            if other not in exit_distance:
                exit_distance[other] = exit_distance[cell] + 1
                queue.append(other)

    downstream = {}
    for cell in elev.keys() - outlets:
        slopes = [
            ((filled[other] - filled[cell]) / (30 * math.dist(cell, other)), other)
            for other in downslope[cell]
        ]
        downstream[cell] = min(
            slopes or [(exit_distance[other], other) for other in flat_neighbours[cell]]
        )[1]
    flow_accumulation = Counter()
    for cell in elev:
        while cell:
            flow_accumulation[cell] += 1
            cell = downstream.get(cell)
    return [
        (
            *cell,
            filled[cell],
            filled[cell] - elev[cell],
            *downstream.get(cell, (None, None)),
            flow_accumulation[cell],
        )
        for cell in elev
    ]
