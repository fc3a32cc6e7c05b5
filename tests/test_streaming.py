"""Tests for streaming jobs under unreliable delivery: out-of-order rows, cross-batch duplicates, mid-batch crashes."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests import builders as make
from tests.builders import DataFolder, at
from tests.comparing import assert_matches_sql, rows
from windrow.operators import watches
from windrow.sources.tables import LOG_LINES, SERVICE_REQUESTS, STATION_OBS
from windrow.streaming import ingestion, logs, notices, stations
from windrow.streaming.jobs import StreamingJob
from windrow.streaming.tables import DailyLog

JOBS = {
    "stream_station_files": stations.StationFiles,
    "stream_station_qc": stations.StationChecks,
    "stream_station_sessions": stations.StationSessions,
    "stream_late_reports": stations.LateReports,
    "stream_threshold_watches": stations.ThresholdWatches,
    "stream_cycle_progress": ingestion.CycleProgress,
    "stream_failure_share": ingestion.FailureRates,
    "stream_monitor_state": ingestion.FeedHealthMonitor,
    "stream_feed_silences": ingestion.FeedGaps,
    "stream_log_volume": logs.LogVolume,
    "stream_log_error_rates": notices.LogErrorRates,
    "stream_station_outages": notices.StationOutages,
}


def add_file_and_process(job: StreamingJob, records: pa.Table | list[dict]) -> None:
    """Write the records to a new Parquet file in the job's input directory and process all available data."""
    input_dir = Path(job.root, "inbox")
    input_dir.mkdir(parents=True, exist_ok=True)
    table = (
        make.to_arrow(job.source.schema, records)
        if isinstance(records, list)
        else records
    )
    pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    job.drain(str(input_dir))


def check_bad_delivery(spark, name: str, data_dir: str, root: Path) -> None:
    def create_job() -> StreamingJob:
        watches_df = watches.explode_stations(
            watches.validate_watches(SERVICE_REQUESTS.read(spark, data_dir))
        )
        return JOBS[name](
            spark,
            str(root),
            *([watches_df] if name == "stream_threshold_watches" else []),
        )

    def write_then_fail(batch, batch_id):
        create_job().apply(batch, batch_id)
        raise InterruptedError

    failing_job = create_job()
    failing_job.apply = write_then_fail
    table = pq.read_table(failing_job.source.path(data_dir))
    if failing_job.ordered_by:
        table = table.sort_by(
            [
                (column, "ascending")
                for column in (failing_job.ordered_by, *failing_job.source.identity)
            ]
        )
    third = table.num_rows // 3

    add_file_and_process(create_job(), table[:third])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        add_file_and_process(failing_job, table[third // 2 : 2 * third])
    add_file_and_process(
        create_job(), pa.concat_tables([table[2 * third :], table[: third // 2]])
    )
    assert_matches_sql(create_job().result(), name, data_dir)


@pytest.fixture(scope="module")
def bad_deliveries(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected delivery checks in a thread pool and yield their futures, keyed by job name."""
    data = DataFolder(spark, tmp_path_factory.mktemp("awkward"))
    awkward.write_edge_case_tables(data, seed=1)
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "bad_deliveries" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        roots = {name: tmp_path_factory.mktemp(name) for name in names}
        yield {
            name: pool.submit(check_bad_delivery, spark, name, data.path, roots[name])
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_unreliable_delivery_does_not_change_result(bad_deliveries, name):
    bad_deliveries[name].result()


def test_late_report_updates_qc_flag_of_next_report_days_later(spark, out):
    job = stations.StationChecks(spark, out)
    pressures = {0: 980, 9: 996, 20: 999}
    add_file_and_process(
        job,
        [
            make.report(i, at(24 * day), pressure=pressures[day])
            for i, day in enumerate(pressures)
        ],
    )
    assert rows(job.result(), "report_id", "pressure_flag") == [
        (0, False),
        (1, True),
        (2, False),
    ]
    add_file_and_process(job, [make.report(3, at(24 * 4), pressure=988)])
    assert rows(job.result(), "pressure_flag") == [(False,)] * 4
    add_file_and_process(job, [make.report(4, at(24 * 9), pressure=900)])
    assert rows(job.result(), "report_id", "pressure_flag") == [
        (0, False),
        (2, True),
        (3, False),
        (4, True),
    ]


def test_late_report_merges_two_sessions(spark, out):
    job = stations.StationSessions(spark, out)
    add_file_and_process(job, [make.report(1, at(23)), make.report(2, at(27))])
    assert rows(job.result(), "n_reports") == [(1,), (1,)]
    add_file_and_process(job, [make.report(3, at(25))])
    assert rows(job.result()) == [("KAAA", at(23), at(27), 3)]


def test_empty_refetch_removes_existing_rows_for_file(spark, out):
    job = stations.StationFiles(spark, out)
    original_file = make.station_file(2, "valid", "2024-03-09 01:00", "never")
    add_file_and_process(job, [original_file])
    assert rows(job.result(), "valid_ts") == [(at(1),)]
    add_file_and_process(job, [make.station_file(1, fetched_at=at(49)), original_file])
    assert rows(job.result()) == []
    assert rows(job.rejected.read(), "file_id", "reason") == [
        (1, "no_data_lines"),
        (2, "bad_time"),
    ]


def test_late_reports_are_routed_to_late_table(spark, out):
    job = stations.LateReports(spark, out)
    on_time_report = make.report(1, at(0.5), received_at=at(3), wind_speed=5)
    add_file_and_process(
        job,
        [
            on_time_report,
            make.report(2, at(0.5), received_at=at(3, microseconds=1), wind_speed=90),
        ],
    )
    assert rows(job.result()) == [("KAAA", at(), 1, 1, 5)]
    assert rows(job.late.read(), "report_id") == [(2,)]


def test_window_spanning_midnight_aggregates_events_from_both_days(spark, out):
    job = ingestion.FailureRates(spark, out)
    add_file_and_process(job, [make.attempt(1, at(seconds=-270), True)])
    add_file_and_process(job, [make.attempt(2, at(seconds=29), False)])
    assert rows(job.result().where("n_events = 2")) == [
        ("goes", at(seconds=-270), 2, 1, 0.5, "warning")
    ]


def test_feed_gap_is_detected_without_new_events_from_source(spark, out):
    job = ingestion.FeedGaps(spark, out)
    add_file_and_process(
        job,
        [make.attempt(1, at(), True), make.attempt(2, at(minutes=10), False, "buoy")],
    )
    assert rows(job.result()) == []
    add_file_and_process(job, [make.attempt(3, at(minutes=11), False, "buoy")])
    assert rows(job.result()) == [("goes", at(), at(minutes=10), None)]
    add_file_and_process(job, [make.attempt(4, at(minutes=12), True)])
    assert rows(job.result(), "recovered_at") == [(at(minutes=12),)]


def test_consecutive_failures_are_counted_across_batches(spark, out):
    job = ingestion.FeedHealthMonitor(spark, out)
    add_file_and_process(
        job, [make.attempt(1, at(1), True), make.attempt(2, at(2), False, error="gone")]
    )
    add_file_and_process(
        job, [make.attempt(3, at(3), False), make.attempt(4, at(4), False)]
    )
    message = "ALERT: goes has failed 3 consecutive times. Last error: gone. Last success: 2024-03-09 01:00:00."
    assert rows(job.alerts.read(), "event_id", "message") == [(4, message)]


def test_report_after_grace_period_does_not_retract_outage_alert(spark, out):
    job = notices.StationOutages(spark, out)
    add_file_and_process(job, [make.report(1, at()), make.report(2, at(9), "KBBB")])
    add_file_and_process(job, [make.report(3, at(1))])
    assert rows(job.result()) == [("KAAA", at(), at(2))]


def test_invalid_watches_are_rejected(spark, data, out):
    watch_specs = [("pressure", 1.0), ("Pressure", 1.0), ("pressure", make.NAN)]
    requests = [
        make.request(i, "watch", variable=name, threshold=threshold)
        for i, (name, threshold) in enumerate(watch_specs)
    ]
    data.put(SERVICE_REQUESTS, requests)
    stations.stream_threshold_watches(spark, data.path, out)
    rejected_df = spark.read.parquet(f"{out}/rejected")
    assert rows(rejected_df, "request_id", "error") == [
        (1, "unknown_variable"),
        (2, "invalid_threshold"),
    ]


def test_multi_file_table_is_replayed_in_place_once_in_batches_until_file_is_rewritten(
    spark, tmp_path, out
):
    table_dir = Path(LOG_LINES.path(tmp_path))
    table_dir.mkdir()
    for file_index in range(6):
        single_row_table = make.to_arrow(
            LOG_LINES.schema, [make.log_line(file_index // 2, "ok")]
        )
        pq.write_table(single_row_table, table_dir / f"{file_index}.parquet")
    for _ in range(2):
        assert rows(logs.stream_log_volume(spark, str(tmp_path), out), "n_lines") == [
            (3,)
        ]
    assert len(list(Path(out, "checkpoint/commits").glob("[0-9]*"))) == 3

    pq.write_table(
        make.to_arrow(LOG_LINES.schema, [make.log_line(7, "ok")]),
        table_dir / "new.parquet",
    )
    assert rows(logs.stream_log_volume(spark, str(tmp_path), out), "n_lines") == [(4,)]
    assert not Path(out, "inbox").exists()
    pq.write_table(
        make.to_arrow(LOG_LINES.schema, [make.log_line(i, "ok") for i in (7, 8)]),
        table_dir / "new.parquet",
    )
    assert rows(logs.stream_log_volume(spark, str(tmp_path), out), "n_lines") == [(5,)]


def test_rewritten_file_is_reprocessed_with_configured_batch_size(spark, data, out):
    data.put(LOG_LINES, [make.log_line(0, "ok")])
    logs.stream_log_volume(spark, data.path, out)
    data.put(LOG_LINES, [make.log_line(i, "ok") for i in range(4)])
    assert rows(
        logs.stream_log_volume(spark, data.path, out, batch_bytes=10), "n_lines"
    ) == [(4,)]
    assert len(list(Path(out, "checkpoint/commits").glob("[0-9]*"))) == 5


def test_read_batch_scans_only_its_own_partitions(spark, out):
    schema = "id bigint, ts timestamp_ntz"
    log = DailyLog(spark, f"{out}/log", schema, "ts")
    days = {at(hour).date() for hour in (0, 24, 48)}
    log.append(make.create_df(spark, schema, [(1, at()), (2, at(24))]), 1)
    log.append(make.create_df(spark, schema, [(3, at())]), 10)
    first_batch_df = log.read_batch(1, days)
    assert rows(first_batch_df) == [(1, at()), (2, at(24))]
    assert {Path(file).parent.name for file in first_batch_df.inputFiles()} == {
        "batch_id=1"
    }
    assert rows(log.read_batch(2, days)) == []


def test_clock_skew_of_one_day_triggers_no_false_outage_alert(spark, data, out):
    hourly_reports = [make.report(hour, at(hour)) for hour in range(9)]
    future_dated_reports = [
        make.report(20 + hour, at(24 + hour), "KFAST", received_at=at(hour))
        for hour in range(9)
    ]
    data.put(
        STATION_OBS,
        [*hourly_reports, *future_dated_reports, make.report(98, at(), "KGONE")],
    )
    assert rows(
        notices.stream_station_outages(spark, data.path, out, state_partitions=2)
    ) == [("KGONE", at(), at(2))]
    assert len(list(Path(out, "checkpoint/state/0").glob("[0-9]*"))) == 2


def test_late_success_resets_consecutive_failures_from_earlier_day(spark, out):
    job = ingestion.FeedHealthMonitor(spark, out)
    add_file_and_process(job, [make.attempt(1, at(1), False)])
    add_file_and_process(
        job, [make.attempt(3, at(30), False), make.attempt(4, at(50), False)]
    )
    add_file_and_process(job, [make.attempt(2, at(25), True)])
    assert rows(
        job.result(), "total_ingestions", "consecutive_failures", "n_alerts"
    ) == [(4, 2, 0)]
    assert rows(job.alerts.read(), "event_id") == [(4,)]


def test_delayed_station_outage_triggers_alert_and_late_rows_are_retained(
    spark, data, out
):
    delayed_report = make.report(50, at(), "KSLOW", received_at=at(minutes=65))
    data.put(
        STATION_OBS,
        [*(make.report(hour, at(hour)) for hour in range(6)), delayed_report],
    )
    job = notices.StationOutages(spark, out, state_partitions=1)
    job.replay(data.path)
    data.put(STATION_OBS, [make.report(51, at(2), "KSLOW")])
    assert rows(job.replay(data.path)) == [("KSLOW", at(minutes=65), at(minutes=185))]
    assert rows(job.set_aside(), "report_id") == [(51,)]


def test_watch_added_between_runs_is_backfilled_from_earlier_reports(spark, data, out):
    requests = [
        make.request(
            threshold,
            "watch",
            feeds=["KAAA"],
            variable="wind_speed",
            threshold=threshold,
        )
        for threshold in (50, 30)
    ]
    data.put(
        STATION_OBS,
        [make.report(1, at(1), wind_speed=40), make.report(2, at(2), wind_speed=60)],
    )
    for n_watches in (1, 2):
        data.put(SERVICE_REQUESTS, requests[:n_watches])
        matches = rows(
            stations.stream_threshold_watches(spark, data.path, out),
            "request_id",
            "n_reports",
            "first_ts",
        )
    assert matches == [(30, 2, at(1)), (50, 1, at(2))]
    data.put(STATION_OBS, [make.report(3, at(3), wind_speed=35)])
    assert rows(
        stations.stream_threshold_watches(spark, data.path, out),
        "request_id",
        "n_reports",
    ) == [(30, 3), (50, 1)]
