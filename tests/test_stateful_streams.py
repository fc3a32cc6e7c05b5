"""Handwritten test cases for state store jobs: timers, state expiry, dropped rows and the stream-stream join."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests import builders as make
from tests.builders import NAN, at
from tests.comparing import assert_matches_sql, rows
from tests.test_streaming import add_file_and_process
from windrow.session import overriding
from windrow.sources.tables import RADAR_RAYS, STATION_OBS
from windrow.streaming import timer_kernels
from windrow.streaming.alignment import GaugeRadarCheck, stream_gauge_radar_check
from windrow.streaming.audit import DeliveryAudit, stream_delivery_audit
from windrow.streaming.progress import ProgressLog
from windrow.streaming.timers import (
    SHARDS_PER_PARTITION,
    FeedEscalations,
    FileAnnouncements,
)


def get_state_row_counts(progress):
    return [count for _, count in rows(progress.read(), "batch_id", "n_state_rows")]


def fail_after_write(job):
    def write_then_fail(batch, batch_id):
        type(job).apply(job, batch, batch_id)
        raise InterruptedError

    job.apply = write_then_fail
    return job


def test_inactive_feed_escalates_on_exact_timer_boundary_and_recovers_after_crash(
    spark, out
):
    def process_attempts(*attempts):
        add_file_and_process(FeedEscalations(spark, out, 1), list(attempts))
        return rows(
            FeedEscalations(spark, out).result(), "changed_at", "state", "waiting_since"
        )

    warning = (at(minutes=10), "warning", at())
    critical = (at(minutes=20), "critical", at())
    assert (
        process_attempts(
            make.attempt(1, at(), False), make.attempt(2, at(minutes=10), False, "buoy")
        )
        == []
    )
    assert process_attempts(
        make.attempt(3, at(minutes=10, microseconds=1), False, "buoy")
    ) == [warning]
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        add_file_and_process(
            fail_after_write(FeedEscalations(spark, out, 1)),
            [make.attempt(4, at(1), False)],
        )
    assert process_attempts(make.attempt(5, at(1), True)) == [
        warning,
        critical,
        (at(1), "recovered", at()),
    ]
    assert set(get_state_row_counts(FeedEscalations(spark, out).progress)) == {1}


def test_success_at_deadline_prevents_warning_and_late_success_does_not_retract_it():
    state = timer_kernels.FeedWaitState(interval=5, since=0)
    assert list(state.ends_with(10)) == []
    assert list(state.lasts_until(30)) == [(20, "warning", 10)]
    assert list(state.ends_with(19)) == []
    assert list(state.ends_with(30)) == [(30, "recovered", 10)]


def test_high_volume_feed_is_preaggregated_before_shuffle():
    attempts = [
        {
            "source": "goes",
            "feed": "",
            "success": True,
            "time": time,
            "slot": time // 500,
        }
        for time in range(1000)
    ]
    (aggregated_batch,) = timer_kernels.condense([pa.RecordBatch.from_pylist(attempts)])
    assert rows(pa.table(aggregated_batch), "time_min", "time_max") == [
        (0, 499),
        (500, 999),
    ]


def test_refetches_are_deduplicated_for_exactly_one_day_then_state_expires(spark, out):
    def make_fetch(file_id, fetched_at, name="a"):
        return make.station_file(file_id, "é", name=name, fetched_at=fetched_at)

    job = FileAnnouncements(spark, out, 1)
    add_file_and_process(
        job,
        [
            make_fetch(2, at()),
            make_fetch(1, at()),
            make_fetch(3, at(), "A"),
            make_fetch(4, at(), "b"),
            make_fetch(5, at(24)),
        ],
    )
    add_file_and_process(
        job,
        [
            make_fetch(6, at(24), "b"),
            make_fetch(7, at(24, microseconds=1)),
            make_fetch(8, at(48)),
        ],
    )
    add_file_and_process(job, [make_fetch(3, at(), "A"), make_fetch(9, at(99), "c")])
    assert rows(job.result(), "file_id", "size_bytes") == [
        (1, 2),
        (3, 2),
        (4, 2),
        (7, 2),
        (9, 2),
    ]
    assert rows(job.overdue(), "file_id") == [(3,)]
    assert (
        max(get_state_row_counts(job.progress)),
        get_state_row_counts(job.progress)[-1],
    ) == (3, 1)


def test_sharded_state_deduplicates_and_expires_per_file_across_restart(spark, out):
    def make_fetches(first_id, fetched_at, file_numbers):
        return [
            make.station_file(first_id + i, name=f"{i}.csv", fetched_at=fetched_at)
            for i in file_numbers
        ]

    add_file_and_process(
        FileAnnouncements(spark, out, 1),
        make_fetches(0, at(), range(200)) + make_fetches(0, at(10), range(200, 400)),
    )
    restarted_job = FileAnnouncements(spark, out, 3)
    add_file_and_process(restarted_job, make_fetches(1000, at(25), range(100, 300)))
    assert rows(restarted_job.result(), "file_id") == [
        (i,) for i in (*range(400), *range(1100, 1200))
    ]
    assert max(get_state_row_counts(restarted_job.progress)) == SHARDS_PER_PARTITION
    state_df = (
        spark.read.format("statestore")
        .load(f"{out}/checkpoint")
        .selectExpr("explode(value.groupState.file_names)")
    )
    assert sorted(rows(state_df)) == [(f"{i}.csv",) for i in range(100, 400)]


def test_duplicate_fetches_and_fetches_missing_name_or_content_are_emitted_once(
    spark, out
):
    def make_fetch(file_id, hours, name, content="x"):
        return make.station_file(
            file_id, name=name, fetched_at=at(hours), content=content
        )

    job = FileAnnouncements(spark, out, 1)
    large_id = 2**62 + 1
    add_file_and_process(
        job,
        [
            make_fetch(1, 0, None),
            make_fetch(2, 1, None),
            make_fetch(3, 0, "", None),
            make_fetch(large_id, 0, " ", ""),
        ]
        * 2,
    )
    add_file_and_process(
        job,
        [
            make_fetch(1, 0, None),
            make_fetch(4, 24, None),
            make_fetch(5, 24, ""),
            make_fetch(6, 25, None, None),
        ]
        * 2,
    )
    emitted_rows = set(rows(job.result(), "file_id", "file_name", "size_bytes"))
    assert emitted_rows == {
        (1, None, 1),
        (3, "", None),
        (6, None, None),
        (large_id, " ", 0),
    }
    assert job.result().count() == len(emitted_rows)
    assert rows(job.overdue(), "file_id") == [(1,)]


def test_late_row_is_counted_once_in_spark_metrics_and_audit_after_crash(spark, out):
    def make_reports(received_day, *id_time_pairs):
        return [
            make.report(report_id, ts, received_at=at(24 * received_day))
            for report_id, ts in id_time_pairs
        ]

    job = DeliveryAudit(spark, out, 1)
    add_file_and_process(
        job, make_reports(0, (1, at(1)), (1, at(1)), (2, at(10, microseconds=999)))
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        add_file_and_process(
            fail_after_write(DeliveryAudit(spark, out)),
            make_reports(1, (3, at(8)), (4, at(8, microseconds=1))),
        )
    add_file_and_process(job, make_reports(2, (5, at(50))))
    assert rows(job.result().drop("delivery_date")) == [
        (None, 3, 0, 2, 1),
        (at(8), 1, 0, 1, 0),
        (at(8), 2, 1, 1, 0),
    ]
    assert rows(job.accepted.read(), "report_id") == [(1,), (2,), (4,), (5,)]
    assert rows(job.late.read(), "report_id") == [(3,)]
    totals_df = job.progress.read().selectExpr(
        "sum(n_dropped_by_watermark)", "sum(bigint(observed.read.n_rows))"
    )
    assert tuple(totals_df.first()) == (1, 6)
    assert get_state_row_counts(job.progress)[-1] == 1


def test_audit_sizes_state_partitions_by_input_not_session_shuffle_partitions(
    spark, data, out
):
    cores = spark.sparkContext.defaultParallelism
    data.put(
        STATION_OBS,
        [
            make.report(1, at(9)),
            make.report(1, at(9)),
            make.report(2, at(1), received_at=at(24)),
        ],
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": str(5 * cores)}):
        audit_df = stream_delivery_audit(spark, data.path, out)
    assert rows(audit_df.drop("delivery_date")) == [
        (None, 2, 0, 1, 1),
        (at(7), 1, 1, 0, 0),
    ]
    assert len(list(Path(out, "checkpoint/state/0").glob("[0-9]*"))) == cores


def test_gauge_radar_join_emits_one_outcome_per_report_and_evicts_state(
    spark, data, out
):
    scans = [
        (at(1), "KTLX", 35),
        (at(1), "KOUN", NAN),
        (at(3), "KTLX", 19),
        (at(6), "KTLX", None),
    ]
    data.put(
        RADAR_RAYS,
        [
            make.ray(i, 0, [dbz], scan_ts=ts, station=name)
            for ts, name, dbz in scans
            for i in (0, 0, 1)
        ],
    )
    readings = [
        (at(1, microseconds=-1), 1),
        (at(1), 0),
        (at(2, microseconds=-1), 1),
        (at(2), 1),
        (at(3), 1),
        (at(6), -1),
    ]
    reports = [
        make.report(i, ts, lat=40, lon=-100, precipitation=inches)
        for i, (ts, inches) in enumerate(readings)
    ]
    data.put(
        STATION_OBS,
        [
            *reports,
            *reports,
            make.report(6, at(1), lat=40),
            make.report(7, at(9), lat=40, lon=-100),
        ],
    )
    result_df = stream_gauge_radar_check(spark, data.path, out, state_partitions=1)
    assert rows(result_df, "report_id", "n_volumes", "max_dbz", "outcome") == [
        (0, 0, None, "uncovered"),
        (1, 2, 35, "radar_only"),
        (2, 2, 35, "agree"),
        (3, 0, None, "uncovered"),
        (4, 1, 19, "gauge_only"),
        (5, 1, None, "no_reading"),
        (6, 0, None, "uncovered"),
        (7, 0, None, "uncovered"),
    ]
    assert_matches_sql(result_df, "stream_gauge_radar_check", data.path)
    # Only the final heartbeat remains in state, once on each side of the join.
    assert get_state_row_counts(ProgressLog(spark, f"{out}/progress"))[-1] == 2
    assert len(list(Path(out, "checkpoint/commits").glob("[0-9]*"))) > 3


def test_gates_are_geolocated_once_with_ray_timestamp_and_rays_missing_geometry_are_unmatched(
    spark, data, out
):
    geometry_columns = (
        "site_lat",
        "site_lon",
        "azimuth_deg",
        "first_gate_m",
        "gate_spacing_m",
    )
    null_geometry_rays = [
        make.ray(0, 0, [60], station=name) | {name: None} for name in geometry_columns
    ]
    empty_rays = [
        make.ray(0, 0, None, station="KNUL"),
        make.ray(0, 0, [], station="KEMP"),
    ]
    data.put(
        RADAR_RAYS,
        [
            make.ray(0, 0, [25, None], elevation_deg=None),
            *null_geometry_rays,
            *empty_rays,
        ]
        * 2,
    )
    data.put(
        STATION_OBS,
        [make.report(1, at(), lat=40, lon=-100, precipitation=1), make.report(2, at())]
        * 2,
    )
    job = GaugeRadarCheck(
        spark, out, RADAR_RAYS.stream(spark, f"{out}/radar_rays/inbox/*"), 1
    )
    result_rows = rows(
        job.replay(data.path), "report_id", "n_volumes", "max_dbz", "outcome"
    )
    assert result_rows == [(1, 1, 25, "agree"), (2, 0, None, "uncovered")]

    joined_df = job.prepare(STATION_OBS.stream(spark, f"{out}/station_obs/inbox/*"))
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined_df._jdf.queryExecution(), "simple"
    )
    per_gate_plan = plan[
        plan.rindex("EventTimeWatermark") : plan.index("Generate posexplode")
    ]
    assert "timestamp_micros" not in per_gate_plan
    assert "Filter" not in per_gate_plan
