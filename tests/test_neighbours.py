"""Test the k-nearest-neighbour join against a brute-force sort of all pairs."""

from random import Random

import pytest

from tests import brute_force
from tests import builders as make
from tests.builders import INF, NAN, at
from tests.comparing import assert_same_rows, rows
from windrow.operators import neighbours
from windrow.plans.serving.stations import nearest_station_conditions
from windrow.sources.tables import SERVICE_REQUESTS, STATION_OBS


def create_positions_df(spark, name, positions):
    return make.create_df(
        spark,
        f"{name} int, lat double, lon double",
        [(i, *pos) for i, pos in enumerate(positions)],
    )


def generate_random_positions(rng, count, lat=0.0, lon=0.0, spread=90.0):
    return [
        (lat + rng.uniform(-spread, spread), lon + 2 * rng.uniform(-spread, spread))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("k", "options"),
    [(5, {}), (1, {"leaf_sites": 60, "broadcast_rows": 0}), (1000, {})],
)
def test_matches_brute_force_for_dense_clusters_poles_and_antimeridian(
    spark, k, options
):
    rng = Random(k)
    edge_cases = [
        (90, 0),
        (90, 77),
        (-90, 5),
        (10, 180),
        (10, -180),
        (10, 179.99),
        (10.01, -179.99),
    ]
    sites = [
        *generate_random_positions(rng, 80),
        *generate_random_positions(rng, 150, 48, 11, 0.2),
        *[(35, -97)] * 100,
        *edge_cases,
    ]
    probes = [
        *generate_random_positions(rng, 60),
        *generate_random_positions(rng, 20, 48, 11, 0.3),
        *[(35.5, -97)] * 40,
        *edge_cases,
        (-34, 83),
    ]
    result = neighbours.join_k_nearest(
        create_positions_df(spark, "probe", probes),
        create_positions_df(spark, "site", sites),
        "site",
        k,
        **options,
    )
    assert_same_rows(
        rows(result, "probe", "rank", "site", "distance_km"),
        brute_force.find_nearest_neighbours(probes, sites, k),
    )


def test_prunes_dense_cluster_candidates_for_distant_probe(spark, monkeypatch):
    candidates, prune = [], neighbours._near_enough
    monkeypatch.setattr(
        neighbours,
        "_near_enough",
        lambda *args: candidates.append(prune(*args)) or candidates[-1],
    )
    cluster_df = create_positions_df(
        spark, "site", generate_random_positions(Random(1), 20_000, 48, 11, 1)
    )
    neighbours.join_k_nearest(
        create_positions_df(spark, "probe", [(20, -40)]), cluster_df, "site", 5
    )
    assert candidates[-1].count() * neighbours.LEAF_SITES < 1000


def test_excludes_rows_with_missing_coordinates(spark):
    positions = [(None, 1), (NAN, 1), (1, 1)]
    result = neighbours.join_k_nearest(
        create_positions_df(spark, "probe", positions),
        create_positions_df(spark, "site", positions),
        "site",
        5,
    )
    assert rows(result, "probe", "site", "distance_km") == [(2, 2, 0)]
    with pytest.raises(ValueError, match="at least one"):
        neighbours.join_k_nearest(result, result, "site", 0)


def test_uses_latest_station_position_and_observations_as_of_request_time(
    spark, data, out
):
    moved = [
        make.report(1, at(), "KB", lat=50, lon=50, temperature=1),
        make.report(2, at(900), "KB", lat=0, lon=179),
    ]
    corrected = [make.report(4, at(5), "KA", temperature=3, wind_speed=INF)] * 2
    others = [
        make.report(3, at(5), "KA", lat=0, lon=-179, temperature=2),
        make.report(5, at(), "KNOWHERE"),
    ]
    data.put(STATION_OBS, [*moved, *corrected, *others])
    times = {1: at(5), 2: at(5, microseconds=-1), 3: at(800)}
    requests = [
        make.request(request_id, "forecast", ts, lat=" 0°", lon="180")
        for request_id, ts in times.items()
    ]
    data.put(
        SERVICE_REQUESTS, [*requests, make.request(4, "forecast", lat="91", lon="0")]
    )
    result = nearest_station_conditions(spark, data.path, out)
    assert rows(
        result,
        "request_id",
        "station_rank",
        "station",
        "valid_ts",
        "temperature",
        "wind_speed",
    ) == [
        (1, 1, "KA", at(5), 3, None),
        (1, 2, "KB", at(), 1, None),
        (2, 1, "KA", None, None, None),
        (2, 2, "KB", at(), 1, None),
        (3, 1, "KA", at(5), 3, None),
        (3, 2, "KB", at(), 1, None),
    ]
    assert rows(spark.read.parquet(f"{out}/rejected"), "request_id", "error") == [
        (4, "out_of_range")
    ]
