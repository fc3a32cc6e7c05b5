"""A cover tree that bounds the inner products between queries and the vectors in one task's batch.

Vectors are augmented with an extra dimension that equalizes their norms while preserving inner products with queries
(Bachrach et al., "Speeding Up the Xbox Recommender System Using a Euclidean Transformation for Inner-Product Spaces",
2014). They then lie on a sphere, where angular distance is a metric and scores decrease with the angle to the query.
A node at level ``l`` covers its points within ``level_radius(l)``. Its first child shares its centre, and child centres
are separated by more than the next level's radius (Beygelzimer et al., "Cover Trees for Nearest Neighbor", 2006).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

BASE = 1.3
LEAF_SIZE = 256
# Limit fan-out: in high dimensions nearly every point would be a next-level centre. A level may then take several splits.
MAX_CHILDREN = 32
# Margin added to every bound, well above any floating-point rounding error.
ANGLE_TOLERANCE = 1e-6


class Node(NamedTuple):
    """A tree node whose ``members`` all lie within angular distance ``radius`` of ``centre``. Leaves have no children."""

    centre: int
    radius: float
    members: np.ndarray
    children: list[Node]

    @property
    def level(self) -> int:
        return math.floor(math.log(math.pi / max(self.radius, ANGLE_TOLERANCE), BASE))


def level_radius(level: int) -> float:
    """Return the angular covering radius of a node at the given level."""
    return math.pi / BASE**level


class CoverTree:
    """A cover tree over the rows of a non-empty matrix."""

    def __init__(self, vectors: np.ndarray, leaf_size: int = LEAF_SIZE) -> None:
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        max_squared_norm = max(squared_norms.max(), 1.0)
        self.norm = math.sqrt(max_squared_norm)
        self.points = (
            np.column_stack([vectors, np.sqrt(max_squared_norm - squared_norms)])
            / self.norm
        )
        self.root = _make_node(0, np.arange(len(vectors)), self.points @ self.points[0])
        stack = [self.root]
        while stack:
            node = stack.pop()
            if len(node.members) > leaf_size and node.radius > ANGLE_TOLERANCE:
                node.children.extend(
                    self._cover(
                        node, min(2 * len(node.members) // leaf_size, MAX_CHILDREN)
                    )
                )
                stack += node.children

    def descend(
        self,
        queries: np.ndarray,
        should_visit: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's members and the indices of the queries that must scan them, in best-first order.

        ``should_visit`` takes query indices and a node's lower and upper score bounds for each, and returns a mask. It
        is called when the node is dequeued, so the caller can use the results found so far to prune more nodes.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        directions = queries / np.where(query_norms > 0, query_norms, 1)[:, None]
        heap, tiebreaker = [], count()

        def enqueue(nodes: list[Node], query_ids: np.ndarray) -> None:
            angles = np.arccos(
                (
                    self.points[[node.centre for node in nodes], :-1]
                    @ directions[query_ids].T
                ).clip(-1, 1)
            )
            radii = np.array([[node.radius + ANGLE_TOLERANCE] for node in nodes])
            lower_bounds = np.cos(np.minimum(angles + radii, math.pi)) - ANGLE_TOLERANCE
            upper_bounds = np.cos(np.maximum(angles - radii, 0)) + ANGLE_TOLERANCE
            for node, lower, upper in zip(
                nodes, lower_bounds, upper_bounds, strict=True
            ):
                heapq.heappush(
                    heap,
                    (-upper.max(), next(tiebreaker), node, query_ids, lower, upper),
                )

        enqueue([self.root], np.arange(len(queries)))
        while heap:
            *_, node, query_ids, lower, upper = heapq.heappop(heap)
            scale = query_norms[query_ids] * self.norm
            query_ids = query_ids[should_visit(query_ids, lower * scale, upper * scale)]
            if len(query_ids) and node.children:
                enqueue(node.children, query_ids)
            elif len(query_ids):
                yield node.members, query_ids

    def _cover(self, node: Node, max_children: int) -> list[Node]:
        """Split a node by farthest-first traversal, assigning each point to its nearest centre.

        Centres are added until all points are covered at the next level or ``max_children`` is reached.
        """
        points = self.points[node.members]
        min_cosine = math.cos(level_radius(node.level + 1))
        centres = [node.centre]
        child_ids = np.zeros(len(points), int)
        cosines = points @ self.points[node.centre]
        while len(centres) < 2 or (
            len(centres) < max_children and cosines.min() < min_cosine
        ):
            farthest = cosines.argmin()
            new_cosines = points @ points[farthest]
            child_ids[new_cosines > cosines] = len(centres)
            cosines = np.maximum(cosines, new_cosines)
            centres.append(node.members[farthest])
        return [
            _make_node(centre, node.members[child_ids == i], cosines[child_ids == i])
            for i, centre in enumerate(centres)
        ]


def _make_node(centre: int, members: np.ndarray, cosines: np.ndarray) -> Node:
    return Node(centre, math.acos(cosines.min().clip(-1, 1)), members, [])
