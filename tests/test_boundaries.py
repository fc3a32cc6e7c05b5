"""Boundary and tie-breaking tests for the reporting jobs, with hand-computed results and duplicated input records."""

import json

import pytest

from tests import builders as make
from tests.builders import NAN, at
from tests.comparing import assert_same_rows, rows
from windrow import registry
from windrow.sources import tables

JUST_BEFORE = {"microseconds": -1}


@pytest.fixture
def run(spark, data):
    """Return a function that writes the named input tables, runs a job and collects the selected columns."""

    def run_job(job_name, columns, **inputs):
        for table_name, records in inputs.items():
            table = getattr(tables, table_name.upper())
            data.put(
                table, records if table is tables.SERVICE_REQUESTS else records * 2
            )
        return rows(registry.jobs()[job_name](spark, data.path), *columns.split())

    return run_job


def counter(metric, labels, values, **kwargs):
    """Build the samples of one series from a mapping of offset in seconds to value."""
    return [
        make.sample(metric, at(seconds=second), value, labels, **kwargs)
        for second, value in values.items()
    ]


def test_current_gfs_cycle_rolls_over_at_hour_five(run):
    request_params = [
        ("gfs", at(5, **JUST_BEFORE), "mirror"),
        ("gfs", at(5), "mirror"),
        ("gfs", at(6), None),
        ("hrrr", at(23), "x"),
    ]
    requests = [
        make.request(i, "ingest", ts, source=source, bucket=bucket)
        for i, (source, ts, bucket) in enumerate(request_params)
    ]
    assert run(
        "cycle_availability",
        "request_id cycle_ts is_available next_available_ts",
        service_requests=requests,
        file_listing=[
            make.listed(make.gfs_path(at(6), 0)),
            make.listed(make.gfs_path(at(), 1)),
        ],
    ) == [
        (0, at(), False, at(10.5)),
        (1, at(6), True, at(10.5)),
        (2, at(6), False, at(16.5)),
        (3, at(23), False, at(24.75)),
    ]


def test_zero_delay_is_not_late_and_median_interpolates_for_even_count(run):
    delays = enumerate([-60, 0, 10, 500])
    listing = [
        make.listed(make.hrrr_path(at(), fhr), modified_at=at(0.75, seconds=delay))
        for fhr, delay in delays
    ]
    columns = "expected_ts n_files n_late median_delay_seconds max_delay_seconds"
    assert run("cycle_delivery_delay", columns, file_listing=listing) == [
        (at(0.75), 4, 2, 5, 500)
    ]


def test_reissued_satellite_file_supersedes_original_for_same_hour(run):
    paths = [
        make.goes_path(1),
        make.goes_path(1, made=9),
        make.goes_path(16, at(1)),
        make.goes_path(17, at(2)),
    ]
    columns = "band path latest_scan_ts domain band_name"
    assert run(
        "satellite_latest_files", columns, file_listing=list(map(make.listed, paths))
    ) == [
        (1, paths[1], at(1, minutes=3), "CONUS", "visible_0.47um"),
        (16, paths[2], at(1, minutes=3), "CONUS", "longwave_ir_13.3um"),
    ]


def test_calm_wind_and_missing_component_at_antimeridian(run):
    fields = {"UGRD": lambda i, j: [0, -10, NAN, 10][j], "VGRD": 0, "PRMSL": 100_000}
    blocks = [make.block(name, fill, lon_idx0=720) for name, fill in fields.items()]
    cells = run(
        "forecast_surface_cells",
        "lon wind_kt wind_direction pressure_inhg temperature_c",
        forecast_blocks=blocks,
    )
    expected_winds = [
        (-180, 0, 0),
        (-179.75, 19.4384, 90),
        (-179.5, None, None),
        (-179.25, 19.4384, 270),
    ]
    assert_same_rows(cells, [(*wind, 29.53, None) for wind in expected_winds] * 4)


def test_history_limit_breaks_timestamp_ties_by_event_id(run):
    attempts = [
        make.attempt(event_id, at(event_id == 0), True) for event_id in range(1002)
    ]
    history = run("ingest_recent_history", "recency event_id", ingest_events=attempts)
    assert history == list(enumerate([0, *range(1001, 2, -1)], 1))


def test_station_ids_are_normalized_and_midnight_belongs_to_next_day(run):
    request = make.request(
        1,
        "ingest",
        source="nexrad",
        bucket="mirror",
        feeds=["tlx", "KTLX", " tlx", "", None],
    )
    listing = [make.listed(make.nexrad_path(at(hour))) for hour in (0, 23, 24)]
    columns = "station n_mentions n_files path status"
    assert run(
        "station_batch_status",
        columns,
        service_requests=[request],
        file_listing=listing,
    ) == [
        ("K TLX", 1, 0, None, "failed"),
        ("KTLX", 2, 2, make.nexrad_path(at(23)), "ok"),
    ]


ATTEMPTS = [
    make.attempt(
        1,
        at(1, **JUST_BEFORE),
        True,
        latency_seconds=2,
        download_seconds=1,
        error_type="Ignored",
    ),
    make.attempt(2, at(1), True, latency_seconds=4),
    make.attempt(
        3, at(1), False, latency_seconds=90, download_seconds=4, process_seconds=0
    ),
    make.attempt(4, at(1), False, "GOES", error_type=""),
]


def test_latency_excludes_failures_and_sources_are_case_sensitive(run):
    totals = run(
        "ingest_summary",
        "scope source total_ingestions success_rate avg_latency_seconds",
        ingest_events=ATTEMPTS,
    )
    assert totals == [
        ("all", "", 4, 0.5, 3),
        ("source", "GOES", 1, 0, 0),
        ("source", "goes", 3, 2 / 3, 3),
    ]


def test_counters_accumulate_across_hour_boundary(run):
    columns = "source status error_type hour_ts n_events counter_value"
    assert run("ingest_counters", columns, ingest_events=ATTEMPTS) == [
        ("GOES", "failure", "", at(1), 1, 1),
        ("goes", "failure", "Unknown", at(1), 1, 1),
        ("goes", "success", "", at(), 1, 1),
        ("goes", "success", "", at(1), 1, 2),
    ]


def test_stage_breakdown_distinguishes_null_from_zero_duration(run):
    stages = run("ingest_stage_breakdown", "", ingest_events=ATTEMPTS)
    assert stages == [("GOES", 1, None, None, None), ("goes", 3, 2.5, 0, None)]


def test_last_error_message_breaks_timestamp_ties_by_highest_id(run):
    records = [
        {"levelname": "ERROR", "message": 'a "b"'},
        {"levelname": "ERROR", "message": "é"},
        {"levelname": "error"},
    ]
    lines = [
        make.log_line(i, text)
        for i, text in enumerate([*map(json.dumps, records), '{"levelname": "ERROR"'])
    ]
    assert run(
        "log_json_problems", "logger level n_lines last_message", log_lines=lines
    ) == [("", "ERROR", 2, "é")]


def test_http_statuses_400_to_599_are_failures(run):
    texts = [
        '"GET /500" 399 12',
        "status=400",
        "status=5990 status=599",
        "status=600",
        "took 404 ms",
    ]
    lines = [make.log_line(i, text, service="backend") for i, text in enumerate(texts)]
    statuses = run("log_http_statuses", "status share is_failure", log_lines=lines)
    assert statuses == [
        (399, 0.25, False),
        (400, 0.25, True),
        (599, 0.25, True),
        (600, 0.25, False),
    ]


def test_failures_after_counter_reset_join_error_lines_in_same_window(run):
    samples = counter(
        "weather_task_total",
        'status="failure",task_name="pull"',
        {0: 7, 299: 9, 300: 1},
    )
    lines = [
        make.log_line(i, text, at(seconds=300))
        for i, text in enumerate(["Pull error", "pull ERROR", "error: pull"])
    ]
    columns = "window_start failures n_lines first_line_id"
    context = run(
        "failure_log_context", columns, metric_samples=samples, log_lines=lines
    )
    assert context == [(at(), 2, 0, None), (at(minutes=5), 1, 2, 1)]


def test_log_level_is_parsed_only_from_valid_json(run):
    texts = [
        '{"levelname": "Info"}',
        '{"levelname": "Info"',
        "level=WARN",
        "all is well",
    ]
    lines = [
        make.log_line(i, text, at(minutes=1, microseconds=i - 1), project=None)
        for i, text in enumerate(texts)
    ]
    assert run("log_level_volume", "", log_lines=lines) == [
        ("", at(), "Info", 1),
        ("", at(minutes=1), "", 2),
    ]


def test_log_line_falls_in_exactly_five_sliding_windows(run):
    lines = [
        make.log_line(1, ""),
        make.log_line(2, "", at(microseconds=1), container=None),
    ]
    rates = run(
        "log_service_rates",
        "tick_ts n_lines n_containers avg_container_rate",
        log_lines=lines,
    )
    assert_same_rows(
        rates,
        [
            (at(minutes=tick), n, n, 1 / 300)
            for tick, n in enumerate([1, 2, 2, 2, 2, 1])
        ],
    )


def test_top_services_break_ties_by_code_point_order(run):
    lines = [
        make.log_line(i, "", service=name) for i, name in enumerate("zzabcdefghiZ")
    ]
    assert run("log_top_services", "rank service", log_lines=lines) == list(
        enumerate("zZabcdefgh", 1)
    )


def test_gauge_becomes_stale_at_five_minutes(run):
    samples = [
        *counter("old", "", {0: 1, 400: NAN}),
        *counter("new", "", {1: 3, 0: 2}),
        *counter("a_total", "", {300: 0}),
    ]
    gauges = run(
        "metric_latest_gauges", "metric value is_stale", metric_samples=samples
    )
    assert gauges == [("new", 3, False), ("old", 1, True)]


def test_counter_increase_falls_in_ten_sliding_windows_even_when_zero(run):
    labels = 'component="db",error_type="Timeout"'
    samples = [
        *counter("weather_errors_total", labels, {0: 0, 30: 60}),
        *counter("weather_errors_total", labels, {0: 5, 31: 5}, instance="b:1"),
    ]
    tick_stats = [(1, 0.2), *[(2, 0.1)] * 9, (1, 0)]
    expected = [
        ("db/Timeout", at(seconds=30 * i), *stats)
        for i, stats in enumerate(tick_stats, 1)
    ]
    assert_same_rows(
        run(
            "rate_breakdowns",
            "group_name tick_ts n_series avg_rate",
            metric_samples=samples,
        ),
        expected,
    )


def test_success_rate_bands_start_at_90_and_95_percent(run):
    samples = [
        *counter(
            "weather_task_total",
            'status="success"',
            {0: 0, 300: 95, 600: 185, 900: 274, 1200: 274},
        ),
        *counter(
            "weather_task_total", 'status="failure"', {0: 0, 300: 5, 600: 15, 900: 26}
        ),
    ]
    overview = run(
        "task_success_overview",
        "tasks_per_minute success_percent band",
        metric_samples=samples,
    )
    assert_same_rows(
        overview,
        [(19, 95, "green"), (18, 90, "yellow"), (17.8, 89, "red"), (0, None, None)]
        * 10,
    )


def test_resource_usage_joins_series_only_when_neither_is_stale(run):
    samples = [
        *counter("node_memory_MemTotal_bytes", "", {0: 200}),
        *counter("node_memory_MemAvailable_bytes", "", {270: 50}),
        *counter("redis_memory_max_bytes", "", {0: 0}),
        *counter("redis_memory_used_bytes", "", {241: 9}),
    ]
    usage = run(
        "resource_usage",
        "resource tick_ts used_bytes used_percent",
        metric_samples=samples,
    )
    assert usage == [
        ("memory", at(seconds=270), 150, 75),
        ("redis", at(seconds=270), 9, None),
    ]


def test_ensemble_probability_excludes_members_equal_to_threshold(run):
    members = [[30, 32, NAN, 34, None], [33], []]
    ensembles = [
        make.ensemble("temperature", values, fhr=fhr)
        for fhr, values in enumerate(members)
    ]
    statistics = run(
        "ensemble_statistics",
        "n_members mean_value spread probability",
        ensemble_forecasts=ensembles,
    )
    assert_same_rows(
        statistics, [(3, 32, 2, 1 / 3), (1, 33, None, 1), (0, None, None, None)]
    )


def test_ensemble_is_scored_against_corrected_observation_at_valid_time(run):
    ensembles = [make.ensemble("wind_speed", [40, 60], fhr=fhr) for fhr in (6, 7)]
    reports = [
        make.report(1, at(6), wind_speed=0),
        make.report(2, at(6), wind_speed=70),
    ]
    scores = run(
        "ensemble_scores",
        "fhr n_cases crps brier",
        ensemble_forecasts=ensembles,
        station_obs=reports,
    )
    assert_same_rows(scores, [(6, 1, 15, 0.25)])
