"""Test the ingestion monitor's alerts, missing-data warnings and snapshots."""

import json
from pathlib import Path

import pytest

from tests.builders import at, attempt
from tests.comparing import assert_matches_sql, rows
from windrow.plans.ingestion import health
from windrow.sources.tables import INGEST_EVENTS


def test_alert_fires_on_third_consecutive_failure(spark, data):
    failures = [
        attempt(i, at(i), False, error="timeout" if i == 1 else None) for i in range(4)
    ]
    data.put(INGEST_EVENTS, [attempt(9, at(1.5), True, "gfs"), *failures])
    assert rows(
        health.ingest_failure_alerts(spark, data.path),
        "event_id",
        "newly_firing",
        "message",
    ) == [
        (
            2,
            True,
            "ALERT: goes has failed 3 consecutive times. Last error: timeout. Last success: Never.",
        ),
        (
            3,
            False,
            "ALERT: goes has failed 4 consecutive times. Last error: timeout. Last success: Never.",
        ),
    ]


def test_warns_of_missing_data_only_when_gap_exceeds_twice_the_interval(spark, data):
    hrrr_events = [attempt(1, at(0.5), False, "hrrr"), attempt(2, at(2), True, "hrrr")]
    data.put(INGEST_EVENTS, [*hrrr_events, attempt(3, at(4), False)])
    warnings_df = health.ingest_missing_data_warnings(spark, data.path).where(
        "source = 'hrrr'"
    )
    assert rows(warnings_df, "check_ts", "message") == [
        (at(0), "WARNING: No data received for hrrr"),
        (at(1), "WARNING: No successful ingestion for hrrr"),
        (
            at(5),
            "WARNING: hrrr data is missing. Last successful ingestion: 2024-03-09 02:00:00 (180.0 minutes ago)",
        ),
    ]


@pytest.mark.parametrize("saved_after", [3, 22])
def test_resuming_from_snapshot_matches_single_run(spark, data, out, saved_after):
    events = [
        attempt(
            i,
            at(5 * (i // 2), microseconds=7),
            i in (1, 9),
            source,
            error=f"é {i}",
            latency_seconds=i / 3,
        )
        for i, source in enumerate((["goes"] * 5 + ["gfs"]) * 5)
    ]
    data.put(INGEST_EVENTS, events[:saved_after])
    health.ingest_monitor_status(spark, data.path, out)
    # Simulate a partially written snapshot left by an interrupted run.
    Path(out, "status/0000000099").mkdir()
    Path(out, "status/0000000099/part-0.json").write_text('{"source": "go')

    data.put(INGEST_EVENTS, events)
    assert_matches_sql(
        health.ingest_monitor_status(spark, data.path, out),
        "ingest_monitor_status",
        data.path,
    )
    latest_dir = max(Path(out, "status").iterdir())
    records = [
        json.loads(line)
        for file in latest_dir.glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert len(records) == 2
    assert all("saved_at" in status for status in records)


@pytest.mark.parametrize("is_cumulative", [True, False])
def test_late_arriving_attempt_is_counted_once(spark, data, out, is_cumulative):
    on_time = [attempt(1, at(1), False), attempt(3, at(30), False)]
    late = [attempt(2, at(26), True)]
    for batch in (on_time, on_time * is_cumulative + late, late):
        data.put(INGEST_EVENTS, batch)
        status_df = health.ingest_monitor_status(spark, data.path, out)
    assert rows(
        status_df, "total_ingestions", "consecutive_failures", "last_success"
    ) == [(3, 1, at(26))]


def test_status_history_is_independent_of_time_bucket_size(spark, data):
    data.put(
        INGEST_EVENTS, [attempt(i, at(minutes=7 * i), i % 5 == 0) for i in range(30)]
    )
    assert_matches_sql(
        health.ingest_status_history(spark, data.path, piece_seconds=600),
        "ingest_status_history",
        data.path,
    )
