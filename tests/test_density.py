"""Tests for density clustering, checked against a brute-force DBSCAN implementation."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.builders import create_df
from tests.comparing import rows
from windrow.operators import density, density_kernels

DEGREES_PER_KM = 1 / 111.195


def run_clustering(spark, points, slots=(0,), **options):
    records = [
        (slot, point_id, *point)
        for slot in slots
        for point_id, point in enumerate(points)
    ]
    points_df = create_df(spark, "slot int, id int, lat double, lon double", records)
    return rows(
        density.cluster(points_df, ["id"], 8, 5, ["slot"], **options),
        "id",
        "n_neighbours",
        "role",
        "cluster.id",
    )


@pytest.mark.parametrize("options", [{}, {"tile_radii": 1.5}, {"block_spots": 40}])
def test_matches_brute_force_dbscan_across_tile_and_block_sizes(spark, options):
    rng = Random(1)
    antimeridian_points = [
        (rng.uniform(0, 1.3), (rng.uniform(179.3, 180.7) + 180) % 360 - 180)
        for _ in range(400)
    ]
    dense_points = [(rng.gauss(40, 0.03), rng.gauss(-100, 0.03)) for _ in range(250)]
    polar_points = [
        (90 - rng.uniform(0, 0.15), rng.uniform(-180, 180)) for _ in range(25)
    ]
    line_points = [(-30 + 3 * DEGREES_PER_KM * step, 20) for step in range(150)]
    points = [
        *antimeridian_points,
        *dense_points,
        *polar_points,
        *line_points,
        *[(10.0, 10.0)] * 300,
        *[(11.0, 11.0)] * 4,
    ]
    rng.shuffle(points)
    expected = brute_force.dbscan(points, 8, 5)
    assert {role for _, _, role, _ in expected} == {"core", "border", "noise"}
    assert run_clustering(spark, points, slots=(0, 1), **options) == sorted(
        expected * 2
    )


def test_shared_border_point_does_not_merge_clusters_and_takes_lowest_cluster_id(spark):
    offsets_km = [14, 17, 17, 17, 17, 7, 0, -3, -3, -3, -3, 100]
    result = run_clustering(
        spark, [(north_km * DEGREES_PER_KM, 0) for north_km in offsets_km]
    )
    assert [cluster_id for *_, cluster_id in result] == [
        0,
        0,
        0,
        0,
        0,
        0,
        6,
        6,
        6,
        6,
        6,
        None,
    ]
    assert (result[5], result[11]) == ((5, 3, "border", 0), (11, 1, "noise", None))


def make_points_table(coords, **columns):
    cells = np.floor(coords / 4).astype(np.int64) @ [1 << 40, 1 << 20, 1]
    return pa.table(
        {
            **dict(zip("xyz", coords.T)),
            "cell": cells,
            "id": np.arange(len(coords)),
            **columns,
        }
    )


@pytest.mark.parametrize("pairs_at_once", [1, 500, 10**9])
@pytest.mark.parametrize("spread_km", [0, 0.5, 4, 40])
def test_bounding_box_pruning_matches_pairwise_distances(
    monkeypatch, spread_km, pairs_at_once
):
    monkeypatch.setattr(density_kernels, "PAIRS_AT_ONCE", pairs_at_once)
    rng = np.random.default_rng(1)
    query_coords, candidate_coords = (
        3000 + spread_km * rng.normal(size=(n, 3)) for n in (300, 400)
    )
    queries = make_points_table(query_coords, is_core=[False] * 300)
    candidates = make_points_table(candidate_coords, weight=rng.integers(1, 9, 400))
    is_neighbour = np.linalg.norm(query_coords[:, None] - candidate_coords, axis=2) <= 8

    expected_counts = (is_neighbour @ candidates["weight"].to_numpy()).tolist()
    assert rows(
        density_kernels.count_neighbours(queries, candidates, 8), "id", "found"
    ) == list(enumerate(expected_counts))
    query_idx, candidate_idx = np.nonzero(is_neighbour)
    expected_cells = set(
        zip(query_idx.tolist(), candidates["cell"].to_numpy()[candidate_idx].tolist())
    )
    assert rows(
        density_kernels.reach_cells(queries, candidates, 8), "id", "found"
    ) == sorted(expected_cells)


def test_kernels_handle_empty_query_or_candidate_points():
    points = make_points_table(np.ones((2, 3)), is_core=[True, False], weight=[1, 1])
    assert density_kernels.count_neighbours(points, points[:0], 8)[
        "found"
    ].to_pylist() == [0, 0]
    assert not len(density_kernels.count_neighbours(points[:0], points, 8))
    assert not len(density_kernels.reach_cells(points, points[:0], 8))
    assert not len(density_kernels.reach_cells(points[:0], points, 8))


def test_rejects_invalid_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        density.cluster(spark.range(0), ["id"], 0, 5)
