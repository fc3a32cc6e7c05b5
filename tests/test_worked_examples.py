"""Boundary-condition tests for each job, with hand-calculated expected results."""

import math

from tests import builders as make
from tests.builders import INF, NAN, at, block, ensemble, report, request, sample
from tests.comparing import assert_same_rows, rows
from windrow import registry
from windrow.sources import tables

DEFAULT_LOCATION = {"lat": 40.0, "lon": -100.0}


def run(data, name, *columns, **input_tables):
    for table, records in input_tables.items():
        data.put(getattr(tables, table.upper()), records)
    return rows(registry.jobs()[name](data.spark, data.path), *columns)


def test_qc_pass_rate_thresholds_are_inclusive(data):
    pressures = {
        0: 1000,
        1: 1010,
        2: 1021,
        3: 1021,
        4: 1021,
        24: 1000,
        25: 1000,
        48: 1020,
        72: NAN,
    }
    actual = run(
        data,
        "qc_pass_rates",
        station_obs=[report(h, at(h), pressure=p) for h, p in pressures.items()],
    )
    assert [row[2:] for row in actual] == [
        (5, 1, 0, 80, "ok"),
        (2, 1, 0, 50, "warning"),
        (1, 1, 0, 0, "critical"),
        (0, 0, 0, None, None),
    ]


def test_anomalies_use_median_baseline_and_skip_stuck_sensors(data):
    values = [10, 11, 12, 13, 20, 21]
    reports = [
        report(i, at(i), temperature=value, pressure=1000 + 50 * (i == 0))
        for i, value in enumerate([*values, 40, -2])
    ]
    assert_same_rows(
        run(data, "station_anomalies", station_obs=reports),
        [("KAAA", at(6), "temperature", 40, 12.5, 5, 3.70975)],
    )


def test_hourly_series_includes_empty_hours_and_applies_corrections(data):
    reports = [
        report(1, at(), temperature=99),
        report(2, at(), temperature=10),
        report(3, at(0.99), temperature=20),
    ]
    actual = run(
        data,
        "station_hourly_series",
        station_obs=[*reports, report(4, at(2), temperature=INF, wind_speed=5)],
    )
    assert [row[1:] for row in actual] == [
        (at(0), 2, 15, None, None, None),
        (at(1), 0, None, None, None, None),
        (at(2), 1, None, None, 5, None),
    ]


def test_rolling_seven_day_extremes_include_six_preceding_days(data):
    reports = [
        report(day, at(24 * day), temperature=t, precipitation=0)
        for day, t in {0: 90, 6: 50, 7: 60}.items()
    ]
    actual = run(
        data,
        "station_daily_summary",
        station_obs=[*reports, report(9, at(1), precipitation=0.01)],
    )
    assert [row[2:] for row in actual] == [
        (2, 90, 90, 50, 90, 90),
        (1, 50, 50, 0, 90, 50),
        (1, 60, 60, 0, 60, 50),
    ]


def test_forecast_asof_join_has_inclusive_three_hour_tolerance(data):
    reports = [
        report(i, ts, **DEFAULT_LOCATION)
        for i, ts in enumerate([at(microseconds=-1), at(3), at(3, microseconds=1)])
    ]
    actual = run(
        data,
        "station_forecast_asof",
        "valid_ts",
        "forecast_f",
        station_obs=reports,
        forecast_blocks=[block("TMP", 300)],
    )
    assert_same_rows(
        actual,
        [(at(microseconds=-1), None), (at(3), 80.33), (at(3, microseconds=1), None)],
    )


def test_radar_asof_join_matches_within_thirty_minutes_and_radar_range(data):
    cases = [(at(0.5), 42.06), (at(0.5), 42.07), (at(0.5, microseconds=1), 40.0)]
    reports = [
        report(i, ts, f"K{i}", lat=lat, lon=-100.0) for i, (ts, lat) in enumerate(cases)
    ]
    actual = run(
        data,
        "station_radar_asof",
        station_obs=reports,
        radar_rays=[make.ray(0, 0, None)],
    )
    assert_same_rows(
        actual, [("K0", at(0.5), "KTLX", at(), math.radians(2.06) * 6371, 1800)]
    )


def test_cube_aggregates_three_sources_into_one_cell(data):
    tile = make.tile(
        make.goes_path(), 400, 2080, Rad=lambda i, j: None if i or j else 250
    )
    reports = [
        report(1, at(0.99), temperature=50, **DEFAULT_LOCATION),
        report(2, at(1), temperature=60, **DEFAULT_LOCATION),
    ]
    actual = run(
        data,
        "multi_source_cube",
        station_obs=reports,
        radar_rays=[make.ray(0, 0, [30, NAN, 40])] * 2,
        satellite_tiles=[tile],
    )
    assert actual == [
        (at(), 200, 1040, 1, 2, 1, 50, 40, 250),
        (at(1), 200, 1040, 1, 0, 0, 60, None, None),
    ]


def test_error_scores_use_reports_less_than_one_hour_old(data):
    observed = [(at(), 50), (at(-0.99), 32), (at(-1), 212)]
    reports = [
        report(i, ts, f"K{i}", temperature=value, **DEFAULT_LOCATION)
        for i, (ts, value) in enumerate(observed)
    ]
    actual = run(
        data,
        "forecast_error_scores",
        station_obs=reports,
        forecast_blocks=[block("TMP", 275)],
    )
    assert_same_rows(
        actual,
        [("gfs", "temperature", 0, 2, -3.15, 5, math.sqrt((8.15**2 + 1.85**2) / 2))],
    )


def test_rain_threshold_is_inclusive_and_scores_are_null_without_events(data):
    reports = [
        report(i, at(), f"K{i}", precipitation=inches, **DEFAULT_LOCATION)
        for i, inches in enumerate((0.1, 0.0))
    ]
    assert run(
        data,
        "rain_skill_scores",
        station_obs=reports,
        forecast_blocks=[block("APCP", 5, "hrrr")],
    ) == [
        ("hrrr", 1, 1, 0, 1, 0, 1, 0.5, 0.5),
        ("hrrr", 5, 0, 0, 2, 0, None, 1, 0),
        ("hrrr", 25, 0, 0, 0, 2, None, None, None),
    ]


def test_reliability_assigns_probability_one_to_last_bin(data):
    forecasts = [
        ensemble("temperature", [33, 40, NAN]),
        ensemble("wind_speed", [51] * 3 + [50] * 7),
    ]
    actual = run(
        data,
        "ensemble_reliability",
        ensemble_forecasts=forecasts,
        station_obs=[report(1, at(6), temperature=32, wind_speed=51)],
    )
    assert actual == [("temperature", 9, 1, 1, 0), ("wind_speed", 3, 1, 0.3, 1)]


def test_request_validation_parses_numeric_prefix_of_coordinates(data):
    points = [(" 90°", "-180x"), ("90.1", "0"), ("NaN", "0"), ("", "x")]
    requests = [
        request(i, "forecast", lat=lat, lon=lon) for i, (lat, lon) in enumerate(points)
    ]
    requests += [
        request(i, "radar", bbox=bbox)
        for i, bbox in enumerate(["9,2, 1,1e3m", "1,2,3", None], 4)
    ]
    assert [
        row[2:] for row in run(data, "request_validation", service_requests=requests)
    ] == [
        ("ok", [90, -180]),
        ("out_of_range", None),
        ("invalid_coordinates", None),
        ("missing_coordinates", None),
        ("ok", [9, 2, 1, 1000]),
        ("invalid_bbox", None),
        ("missing_bbox", None),
    ]


def test_outlook_returns_seven_days_from_single_cycle(data):
    blocks = [
        block("TMP", kelvin, fhr=fhr)
        for fhr, kelvin in {0: 280, 23: 300, 24: 290}.items()
    ]
    blocks += [
        block("PRATE", rate, fhr=fhr) for fhr, rate in enumerate((0, 0, 0, 1, NAN))
    ]
    blocks += [block("TMP", 200, cycle_ts=at(18))]
    requests = [request(1, "forecast", at(12), lat="40", lon="-100")]
    actual = run(
        data,
        "point_forecast_outlook",
        "day",
        "high_f",
        "low_f",
        "precipitation_probability",
        forecast_blocks=blocks,
        service_requests=requests,
    )
    assert_same_rows(
        actual,
        [
            (0, 80.33, 44.33, 25),
            (1, 62.33, 62.33, None),
            *((day, None, None, None) for day in range(2, 7)),
        ],
    )


def test_cpu_usage_requires_two_samples_in_window(data):
    idle_seconds = {0: (100, 112), 1: (100, 3)}
    samples = [
        sample(
            "node_cpu_seconds_total",
            at(seconds=15 * i),
            value,
            f'cpu="{cpu}",mode="idle"',
        )
        for cpu, values in idle_seconds.items()
        for i, value in enumerate(values)
    ]
    actual = run(
        data,
        "cpu_usage",
        "tick_ts",
        "n_cores",
        "cpu_percent",
        "busiest_core_percent",
        metric_samples=samples,
    )
    assert_same_rows(
        actual, [(at(seconds=30 * tick), 2, 50, 80) for tick in range(1, 10)]
    )


def test_histogram_mean_is_null_without_observations(data):
    series = {"wait_sum": (10, 16, 16), "wait_count": (1, 5, 5)}
    samples = [
        sample(name, at(seconds=30 * i), value)
        for name in series
        for i, value in enumerate(series[name])
    ]
    actual = run(
        data,
        "histogram_means",
        "tick_ts",
        "observations",
        "mean_value",
        metric_samples=samples,
    )
    assert actual == [
        *((at(seconds=30 * tick), 4, 1.5) for tick in range(1, 11)),
        (at(seconds=330), 0, None),
    ]


def test_histogram_bucket_upper_bound_is_inclusive(data):
    events = [
        make.attempt(i, at(), True, latency_seconds=value)
        for i, value in enumerate((5, 5.001, 1801))
    ]
    counts = dict(
        run(data, "ingest_histograms", "le", "bucket_count", ingest_events=events * 2)
    )
    assert counts == {
        "1": 0,
        "5": 1,
        **dict.fromkeys(("10", "30", "60", "120", "300", "600", "1800"), 2),
        "+Inf": 3,
    }


def test_throughput_uses_five_minute_increase_and_handles_counter_resets(data):
    series = {
        "node_network_receive_bytes_total": (100, 700),
        "node_network_transmit_bytes_total": (900, 300),
    }
    samples = [
        sample(name, at(seconds=30 * i), value)
        for name in series
        for i, value in enumerate(series[name])
    ]
    actual = run(
        data,
        "network_throughput",
        "tick_ts",
        "receive_rate",
        "transmit_rate",
        metric_samples=samples,
    )
    assert actual == [(at(seconds=30 * tick), 2, 1) for tick in range(1, 11)]


def test_files_processed_rate_sums_workers_over_one_minute_window(data):
    samples = [
        sample(
            "weather_files_processed_total",
            at(seconds=30 * i),
            i * n,
            'format="csv",source="asos"',
            instance=f"w{n}",
        )
        for i in (0, 1)
        for n in (2, 5)
    ]
    assert run(data, "files_processed_rates", metric_samples=samples) == [
        ("asos", "csv", at(seconds=s), 7) for s in (30, 60)
    ]


def test_endpoint_traffic_counts_requests_without_response_size(data):
    suffixes = ["200 12", "502 -", "404", f"200 {10**15}"]
    lines = [
        make.log_line(i, f'"GET /api?day={i} HTTP/1.1" {suffix}')
        for i, suffix in enumerate(suffixes)
    ]
    assert run(data, "log_endpoint_traffic", log_lines=lines) == [
        ("GET", "/api", at(), 4, 2, 10**15 + 12)
    ]


def test_freezing_level_uses_lowest_crossing(data):
    profiles = {0: (283.15, 263.15, 280), 1: (273, 280, 260), 2: (280, NAN, 275)}
    blocks = [
        block(name, value, fhr=fhr, level_hpa=level)
        for fhr, temperatures in profiles.items()
        for level, kelvin, height in zip(
            (1000, 850, 700), temperatures, (100, 1500, 3000)
        )
        for name, value in (("TMP", kelvin), ("HGT", height))
    ]
    actual = set(
        run(
            data,
            "forecast_freezing_level",
            "fhr",
            "n_levels",
            "status",
            "height_m",
            forecast_blocks=blocks,
        )
    )
    assert {(*row[:3], row[3] and round(row[3], 1)) for row in actual} == {
        (0, 3, "found", 800),
        (1, 3, "below", None),
        (2, 2, "above", None),
    }


def test_temperature_analysis_wraps_prime_meridian_and_rejects_outliers(data):
    blocks = [
        block("TMP", lambda i, j: None if i else 280, lat_idx0=360, lon_idx0=start)
        for start in (0, 1436)
    ]
    reports = [
        report(i, at(), f"K{i}", lat=0.0, lon=0.0, temperature=value)
        for i, value in enumerate((50, 63))
    ]
    actual = run(
        data,
        "surface_temperature_analysis",
        "lon_idx",
        "n_stations",
        "analysis_k",
        forecast_blocks=blocks,
        station_obs=reports,
    )
    assert_same_rows(
        actual,
        [
            *((col, 1, 283.15) for col in (1439, 0, 1)),
            *((col, 0, 280) for col in (1436, 1437, 1438, 2, 3)),
        ],
    )


def test_tile_pyramid_weights_cells_equally_at_every_level(data):
    cells = make.ground([[0, 0, 9], [NAN, None, None]], 0, 254) * 2
    actual = run(
        data,
        "terrain_tile_pyramid",
        "level",
        "pixel_col",
        "tile_col",
        "n_cells",
        "mean_elev",
        "max_error",
        terrain_cells=cells,
    )
    assert actual[:5] == [
        (0, 254, 0, 1, 0, 0),
        (0, 255, 0, 1, 0, 0),
        (0, 256, 1, 1, 9, 0),
        (1, 127, 0, 2, 0, 0),
        (1, 128, 0, 1, 9, 0),
    ]
    assert actual[-5:] == [(level, 0, 0, 3, 3, 6) for level in range(9, 14)]


def test_wind_exposure_reports_first_ridge_gale_and_breaks_lift_ties_by_earliest_time(
    data,
):
    winds = {0: (10, 0), 1: (-26, 0), 2: (10, 30)}
    blocks = [
        block(name, value, fhr=fhr)
        for fhr in winds
        for name, value in zip(("UGRD", "VGRD"), winds[fhr])
    ]
    ridge = make.ground([[0, 0, 0], [0, 20, 30], [0, 0, 0]], 50 * 3600, 260 * 3600)
    actual = run(
        data, "terrain_wind_exposure", forecast_blocks=blocks, terrain_cells=ridge
    )
    assert_same_rows(
        actual, [(180_001, 936_001, 5, at(), math.hypot(10, 30) * 1.94384, True, at(1))]
    )


def test_watch_uses_latest_forecast_with_valid_members_from_start_time(data):
    forecasts = [
        ensemble("wind_speed", [50, 51, NAN, 20, 60], fhr=fhr) for fhr in (5, 6, 7)
    ]
    forecasts += [
        ensemble("wind_speed", [None], cycle_ts=at(6), fhr=0),
        ensemble("wind_speed", [50], cycle_ts=at(6), fhr=1),
    ]
    watch = request(
        1,
        "watch",
        at(6),
        feeds=["KAAA", "KAAA", None],
        variable="wind_speed",
        threshold=50.0,
    )
    actual = run(
        data,
        "watch_exceedance_outlook",
        ensemble_forecasts=forecasts,
        service_requests=[watch],
    )
    assert actual == [(1, "KAAA", at(6), "wind_speed", at(), 4, 0.5)]


def test_runoff_accumulates_downslope_to_hotspot_threshold(data):
    slope = make.ground([[50, 40, 30, 20, 10]], 50 * 3600, 260 * 3600)
    rain = [block("PRATE", 0.0625, fhr=24)]
    actual = run(
        data,
        "flash_flood_hotspots",
        terrain_cells=slope,
        forecast_blocks=[*rain, block("PRATE", 9, fhr=25)],
    )
    assert actual == [(180_000, 936_002, 3, 5 * 225)]
