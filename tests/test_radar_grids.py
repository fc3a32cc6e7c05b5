"""Test the constant-altitude grid against brute force, and the grid stores after late rays and option changes."""

import math
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests import builders as make
from tests.builders import NAN, at
from tests.comparing import assert_same_rows, rows
from windrow.operators import radar_levels
from windrow.sources.tables import RADAR_RAYS


def generate_radar_volume(rng, n_rays, **overrides):
    def generate_gates():
        return [rng.choice([None, NAN, *range(10, 16)]) for _ in range(30)]

    tilts = [rng.choice([0.5, 3, 9]) for _ in range(n_rays)]
    return [
        make.ray(
            i, rng.uniform(0, 360), generate_gates(), elevation_deg=tilt, **overrides
        )
        for i, tilt in enumerate(tilts)
    ]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by table name, as lines with the root operator first."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **kwargs):
        plans[path.rpartition("/")[2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        original_write(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("sector_deg", [7, 360])
def test_grid_matches_brute_force_weighted_average_of_gates(data, sector_deg):
    rays = generate_radar_volume(Random(1), 80, gate_spacing_m=400)
    gates = []
    for ray in rays:
        azimuth, tilt = math.radians(ray["azimuth_deg"]), math.radians(
            ray["elevation_deg"]
        )
        valid_gates = [
            (1000 + 400 * i, value)
            for i, value in enumerate(ray["reflectivity"])
            if value not in (None, NAN)
        ]
        gates += [
            (
                r * math.cos(azimuth),
                r * math.sin(azimuth),
                r * math.sin(tilt) + r * r / 17e6,
                z,
            )
            for r, z in valid_gates
        ]
    gates, expected = np.array(gates), []
    for row, col in product(range(40), repeat=2):
        centre = (460 * row - 8970, 460 * col - 8970, 1000)
        radius_sq = max(500, 0.1 * math.hypot(*centre[:2])) ** 2
        dist_sq = np.square(gates[:, :3] - centre).sum(axis=1)
        if (in_radius := dist_sq < radius_sq).any():
            weights = (radius_sq - dist_sq) / (radius_sq + dist_sq) * in_radius
            expected.append(
                (
                    row,
                    col,
                    np.average(gates[:, 3], weights=weights).item(),
                    in_radius.sum().item(),
                )
            )

    level = radar_levels.GridLevel(spread=0.1)
    grid_df = radar_levels.interpolate_to_level(
        data.put(RADAR_RAYS, rays * 2), ["reflectivity"], 40, 9200, level, sector_deg
    )
    assert_same_rows(
        rows(grid_df, "grid_row", "grid_col", "reflectivity", "n_gates"), expected
    )
