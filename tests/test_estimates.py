"""Test that sketch-based jobs stay within their error bounds of the exact result."""

from random import Random

import pytest

from tests import awkward
from tests.builders import at, attempt, report
from tests.comparing import rows, run_sql
from windrow import registry
from windrow.plans.ingestion.statistics import ingest_latency_quantiles
from windrow.plans.stations.series import reporting_station_counts
from windrow.plans.verification.scores import ensemble_error_quantiles
from windrow.sources.tables import INGEST_EVENTS, STATION_OBS


def assert_within_rank_error(estimates, quantiles, values):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert sum(value < estimate - 1e-9 for value in values) <= (
            quantile + 0.001
        ) * len(values)
        assert sum(value <= estimate + 1e-9 for value in values) >= (
            quantile - 0.001
        ) * len(values)


def test_latency_quantiles(spark, data):
    rng = Random(1)
    latencies = {
        "nexrad": [rng.expovariate(0.1) for _ in range(30_000)],
        "goes": [3.0, 3.0, 9.0],
        "gfs": [1.0],
    }
    pairs = [
        (source, latency) for source, values in latencies.items() for latency in values
    ]
    events = [
        attempt(i, at(), True, source, latency_seconds=latency)
        for i, (source, latency) in enumerate(pairs)
    ]
    data.put(
        INGEST_EVENTS,
        [*events, *events[-2:] * 9, attempt(-1, at(), False, latency_seconds=1e9)],
    )
    actual = rows(ingest_latency_quantiles(spark, data.path))
    assert len(actual) == len(latencies)
    for source, _, count, max_latency, *estimates in actual:
        assert (count, max_latency) == (len(latencies[source]), max(latencies[source]))
        assert_within_rank_error(estimates, (0.5, 0.95, 0.99), latencies[source])


def test_ensemble_error_quantiles(spark, data):
    awkward.write_edge_case_tables(data)
    cases_sql = registry.sql("ensemble_cases")
    query = f"SELECT variable, fhr, list(observed - list_avg(usable)) FROM ({cases_sql}) GROUP BY ALL"
    actual = rows(ensemble_error_quantiles(spark, data.path))
    for (*key, errors), (variable, fhr, count, *estimates) in zip(
        rows(run_sql(query, data.path)), actual, strict=True
    ):
        assert (variable, fhr, count) == (*key, len(errors))
        assert_within_rank_error(estimates, (0.05, 0.5, 0.95), errors)


def test_station_counts(spark, data):
    stations = {
        0: range(20_000),
        23: range(15_000, 30_000),
        24: ["", "a", "A", "a"],
        47: ["b"],
    }
    reports = [
        (hour, str(station)) for hour, names in stations.items() for station in names
    ]
    data.put(
        STATION_OBS,
        [
            report(i, at(hour + 0.5), station)
            for i, (hour, station) in enumerate(reports)
        ],
    )
    counts = rows(
        reporting_station_counts(spark, data.path),
        "hour_ts",
        "n_stations",
        "n_stations_24h",
    )
    assert [hour_ts for hour_ts, *_ in counts] == [at(hour) for hour in stations]
    exact_counts = [20_000, 20_000, 15_000, 30_000, 3, 15_003, 1, 4]
    assert [count for _, *pair in counts for count in pair] == pytest.approx(
        exact_counts, rel=0.03
    )
