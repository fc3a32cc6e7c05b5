"""Test depression filling and drainage against a single-heap priority-flood reference."""

import math
from random import Random

import pytest

from tests import brute_force
from tests import builders as make
from tests.builders import NAN, at
from tests.comparing import assert_same_rows, rows
from windrow.plans.terrain.hydrology import (
    terrain_filled_drainage,
    terrain_snowfall_outlook,
)
from windrow.sources.tables import FORECAST_BLOCKS, TERRAIN_CELLS


def assert_matches_priority_flood(spark, data_dir, **options):
    cells = rows(TERRAIN_CELLS.read(spark, data_dir))
    elev = {
        (row, col): height
        for row, col, height in cells
        if height is not None and math.isfinite(height)
    }
    actual = rows(terrain_filled_drainage(spark, data_dir, **options))
    assert actual == sorted(brute_force.priority_flood_drainage(elev))
    assert sum(
        accumulation for *_, to_col, accumulation in actual if to_col is None
    ) == len(elev)


@pytest.mark.parametrize("tile", [5, 16, 512])
def test_handles_nested_depressions_and_voids_at_any_tile_size(spark, data, tile):
    rng = Random(tile)
    heights = [
        [rng.randrange(6) + 4 * (max(abs(y - 20), abs(x - 20)) == 6) for x in range(40)]
        for y in range(40)
    ]
    heights[5][5], heights[33][8] = None, NAN
    cells = make.ground(heights, row0=-17, col0=500)
    data.put(TERRAIN_CELLS, [*cells, *cells[::7], *make.ground([[-3]], 9000, 9000)])
    assert_matches_priority_flood(spark, data.path, tile=tile)


def test_handles_depression_that_exits_and_reenters_a_tile(spark, data):
    lake = [
        "#########",
        "#.......#",
        "#######.#",
        "#.......#",
        "#.#######",
        "#.......5",
        "#########",
    ]
    data.put(
        TERRAIN_CELLS,
        make.ground(
            [[{"#": 9, ".": 1, "5": 5}[char] for char in line] for line in lake]
        ),
    )
    assert_matches_priority_flood(spark, data.path, tile=6)


def test_sample_terrain_matches_priority_flood(spark, sample_data):
    assert_matches_priority_flood(spark, str(sample_data / "sf0.01"))


def test_fills_depression_to_spill_point_and_writes_tiles(spark, data, out):
    data.put(TERRAIN_CELLS, make.ground([[9, 9, 9, 9], [9, 1, 2, 4], [9, 9, 9, 9]]))
    drainage_df = terrain_filled_drainage(spark, data.path, out, tile=2)
    assert rows(drainage_df.where("row_idx = 1 AND col_idx > 0")) == [
        (1, 1, 4, 3, 1, 2, 1),
        (1, 2, 4, 2, 1, 3, 2),
        (1, 3, 4, 0, None, None, 3),
    ]
    assert (
        spark.read.parquet(f"{out}/drainage_tiles")
        .select("tile_row", "tile_col")
        .distinct()
        .count()
        == 4
    )


def test_forecasts_snowfall_only_at_high_elevation(spark, data):
    data.put(TERRAIN_CELLS, make.ground([[0, 2000]], 200 * 900, 1040 * 900))
    steps = {0: (270, 0), 1: (278, 0.5), 4: (285, 0.25)}
    blocks = [
        make.block(name, value, fhr=fhr)
        for fhr in steps
        for name, value in zip(("TMP", "PRATE"), steps[fhr])
    ]
    data.put(FORECAST_BLOCKS, [*blocks, make.block("TMP", 200, cycle_ts=at(4))])
    assert_same_rows(
        rows(terrain_snowfall_outlook(spark, data.path).drop("row_idx", "col_idx")),
        [(3.35, 6300.0, 0.0, None), (-9.65, 6300.0, 5400.0, at(1))],
    )
