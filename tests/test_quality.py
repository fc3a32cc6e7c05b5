"""Test quality control of station time series."""

import pytest

from tests.builders import INF, NAN, at, create_df, report
from tests.comparing import max_rows_per_partition, rows
from windrow import workspace
from windrow.config.settings import Limits
from windrow.operators import quality, reports
from windrow.plans.stations.quality import station_qc_run, station_spike_repair
from windrow.sources.tables import STATION_OBS


def create_series_df(spark, values, hours=None):
    """Create one station's time series in reverse row order, eight hours apart by default to span several days."""
    times = [at(hour) for hour in hours or range(0, 8 * len(values), 8)]
    points = [("KAAA", ts, value) for ts, value in zip(times, values)]
    return create_df(
        spark, "station string, valid_ts timestamp_ntz, x double", reversed(points)
    )


def checked(spark, values, limits, column, hours=None):
    result = quality.unpivot_variables(
        quality.check_and_fill(create_series_df(spark, values, hours), {"x": limits})
    )
    return [value for _, value in rows(result, "valid_ts", column)]


@pytest.mark.parametrize(
    ("values", "max_change", "flagged"),
    [
        pytest.param([70 + i / 2 for i in range(24)], 10, [], id="gradual"),
        pytest.param(
            [{10: 150, 15: -20}.get(i, 70) for i in range(24)],
            10,
            [10, 11, 15, 16],
            id="up and down",
        ),
        pytest.param(
            [70, 71, 90, 72, 73, 110, 74, 75, 76, 77], 5, [2, 3, 5, 6], id="two spikes"
        ),
        pytest.param([70, 71, NAN, 93, None, 60], 5, [], id="gaps hide jumps"),
        pytest.param([70, 71, INF, 73, 74], 5, [2, 3], id="infinity"),
        pytest.param([INF, INF, -INF], 5, [2], id="equal infinities"),
        pytest.param([70, 70, 70], 0, [], id="the limit itself passes"),
        pytest.param([-10, -11, -12, -13, -14], 2, [], id="below zero"),
        pytest.param([70], 5, [], id="one report"),
        pytest.param([], 5, [], id="no report"),
    ],
)
def test_step_check(spark, values, max_change, flagged):
    flags = checked(spark, values, Limits(max_change=max_change), "step_flag")
    assert flags == [index in flagged for index in range(len(values))]


def test_minimum_check(spark):
    assert checked(spark, [0, -0.1, NAN, -INF], Limits(minimum=0), "min_flag") == [
        False,
        True,
        False,
        True,
    ]


def test_interpolates_interior_gaps_and_forward_fills_trailing_gaps(spark):
    values = [NAN, 1, None, NAN, 4, None, None]
    assert checked(spark, values, Limits(), "filled_value") == [None, 1, 2, 3, 4, 4, 4]
    assert checked(spark, values, Limits(), "was_filled") == [
        False,
        False,
        True,
        True,
        False,
        True,
        True,
    ]


def test_infinity_is_preserved_but_not_used_for_interpolation(spark):
    assert checked(spark, [0, INF, None, 9], Limits(), "filled_value") == [0, INF, 6, 9]


def test_fill_interpolates_by_row_position_and_repair_by_time(spark):
    values, hours = [0, None, 10], [0, 10, 100]
    assert checked(spark, values, Limits(), "filled_value", hours) == [0, 5, 10]
    assert rows(
        quality.repair_values(create_series_df(spark, values, hours), {"x": Limits()}),
        "clean_value",
    ) == [(0,), (1,), (10,)]


def test_repair_replaces_spike_and_following_value(spark):
    repaired_df = quality.repair_values(
        create_series_df(spark, [INF, None, 1, 50, 3, 4]), {"x": Limits(max_change=5)}
    )
    assert [
        row[1:] for row in rows(repaired_df, "valid_ts", "status", "clean_value")
    ] == [
        ("flagged", None),
        ("missing", None),
        ("good", 1),
        ("flagged", 2),
        ("flagged", 3),
        ("good", 4),
    ]


def test_hourly_violation_count_excludes_jumps_across_long_gaps(spark):
    result = quality.check_consistency(
        create_series_df(spark, [0, 30, 60], [0, 0.5, 3.5]),
        {"x": Limits(max_change=10)},
    )
    assert rows(result) == [("KAAA", "x", 3, False, [at(0.5), at(3.5)], 1)]


def test_skips_variables_missing_from_schema(spark):
    some_present = {"x": Limits(1), "humidity": Limits(1)}
    none_present = {"humidity": Limits(1)}
    assert rows(
        quality.unpivot_variables(
            quality.check_and_fill(create_series_df(spark, [1]), some_present)
        ),
        "variable",
    ) == [("x",)]
    assert (
        rows(
            quality.unpivot_variables(
                quality.check_and_fill(create_series_df(spark, [1]), none_present)
            )
        )
        == []
    )


def test_qc_run_reads_limits_from_file_and_writes_counts(spark, data, out, tmp_path):
    limits_file = tmp_path / "limits.toml"
    limits_file.write_text("[visibility]\nmax_change = 2\nminimum = 1\n")
    data.put(
        STATION_OBS,
        [
            report(i, at(i), visibility=miles)
            for i, miles in enumerate([0.5, 1, 5, None])
        ],
    )
    station_qc_run(spark, data.path, out, limits_file=str(limits_file))
    assert rows(spark.read.parquet(f"{out}/counts")) == [("visibility", 4, 2, 1)]


def test_wide_to_long_round_trip(spark, sample_data):
    observations_df = STATION_OBS.read(spark, sample_data / "sf0.001")
    latest_df = reports.get_latest_reports(
        observations_df.replace(NAN, None), reports.VARIABLE_NAMES
    )
    assert rows(reports.to_wide(reports.to_long(latest_df))) == rows(latest_df)


def test_repairs_long_series_with_bounded_partition_size(spark, data, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 200)
    data.put(
        STATION_OBS,
        [report(i, at(12 * i), pressure=None if i % 8 else i) for i in range(1001)],
    )
    repaired_df = station_spike_repair(spark, data.path)
    assert rows(repaired_df.where("variable = 'pressure'"), "clean_value") == [
        (i,) for i in range(1001)
    ]
    assert max_rows_per_partition(repaired_df) <= 400
