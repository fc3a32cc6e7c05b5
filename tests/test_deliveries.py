"""Tests for incremental loads into stores and for the options that select what to ingest."""

from pathlib import Path

import pytest

from tests import builders as make
from tests.builders import at
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from windrow.plans.forecasts.ingest import forecast_latest_upsert, hrrr_cycle_ingest
from windrow.plans.ingestion import requested
from windrow.plans.ingestion.all_sources import all_sources_ingest
from windrow.plans.ingestion.requested import requested_feed_ingest
from windrow.plans.stations.ingest import (
    station_batch_store,
    station_csv_ingest,
    station_ingest_with_qc,
)
from windrow.sources.stores import resolve_store_path
from windrow.sources.tables import (
    FORECAST_BLOCKS,
    RADAR_RAYS,
    SATELLITE_TILES,
    SERVICE_REQUESTS,
    STATION_FILES,
)
from windrow.streaming.scans import stream_scan_ingest


def write_feed_files(data, *hours):
    """Write one satellite scan, radar volume and station file for each given hour of a single day."""
    data.put(
        SATELLITE_TILES,
        [make.tile(make.goes_path(start=at(hour)), Rad=hour) for hour in hours],
    )
    data.put(RADAR_RAYS, [make.ray(0, 45, [hour], scan_ts=at(hour)) for hour in hours])
    data.put(
        STATION_FILES,
        [
            make.station_file(
                h, "valid", f"2024-03-09 0{h}:00", name=f"K{h}_.csv", fetched_at=at(h)
            )
            for h in hours
        ],
    )


def list_parquet_files(output_dir, table):
    return sorted(Path(output_dir, table).rglob("*.parquet"))


def test_merges_file_split_across_two_batches(spark, data, out):
    for x0, ray_numbers in ((0, (0, 1)), (8, (1, 2))):
        data.put(SATELLITE_TILES, [make.tile(make.goes_path(), 0, x0, Rad=1)])
        data.put(
            RADAR_RAYS,
            [
                make.ray(number, 0, [5, None, make.NAN], velocity=[1])
                for number in ray_numbers
            ],
        )
        manifest_df = stream_scan_ingest(spark, data.path, out)
    assert rows(manifest_df, "source", "n_records", "n_values") == [
        ("goes", 2, 128),
        ("nexrad", 3, 6),
    ]
    for store_path, n_records in rows(manifest_df, "store_path", "n_records"):
        assert (
            spark.read.parquet(resolve_store_path(out, store_path)).count() == n_records
        )


def test_late_arriving_older_fetch_does_not_overwrite_group(spark, data, out):
    for file_id in (2, 3, 1):
        data.put(
            STATION_FILES,
            [
                make.station_file(
                    file_id, "valid", "2024-03-09 01:00", fetched_at=at(file_id)
                )
            ],
        )
        groups_df = station_batch_store(spark, data.path, out)
    assert (
        rows(groups_df, "file_id")
        == rows(spark.read.parquet(f"{out}/observations"), "file_id")
        == [(3,)]
    )


def test_long_or_special_character_radar_names_get_distinct_store_paths(
    spark, data, out
):
    names = ["K" * 300 + "1", "K" * 300 + "2", "K/é 😀", "K_é 😀", ".."]
    data.put(RADAR_RAYS, [make.ray(0, 0, None, station=name) for name in names])
    all_sources_ingest(spark, data.path, out, sources=["nexrad"])
    for name in names:
        assert rows(
            spark.read.parquet(resolve_store_path(out, f"nexrad/2024/03/09/{name}/")),
            "station",
        ) == [(name,)]


def test_restart_without_run_id_skips_only_completed_unchanged_sources(
    spark, data, out
):
    def read_results():
        return {
            path.stem: path.read_text()
            for path in Path(out, "runs").glob("*/results/*.json")
        }

    write_feed_files(data, 1)
    # Simulate a corrupt input table.
    Path(RADAR_RAYS.path(data.path)).write_text("this is no Parquet file")
    all_sources_ingest(spark, data.path, out, sources=["goes", "nexrad", "gfs"])
    results_before = read_results()
    data.put(RADAR_RAYS, [make.ray(0, 0, None)])
    data.put(FORECAST_BLOCKS, [make.block("TMP", 1)])
    assert (
        all_sources_ingest(
            spark, data.path, out, sources=["goes", "nexrad", "gfs"]
        ).count()
        == 3
    )
    assert len(list(Path(out, "runs").glob("*/results"))) == 1
    assert [
        source
        for source, result in read_results().items()
        if result == results_before[source]
    ] == ["goes"]


def test_upsert_merges_new_cycle_and_late_block_without_rewriting_other_partitions(
    spark, data, out
):
    blocks = [make.block("TMP", day, cycle_ts=at(24 * day)) for day in range(3)]
    data.put(FORECAST_BLOCKS, blocks[:2])
    forecast_latest_upsert(spark, data.path, out)
    files_before = list_parquet_files(out, "latest/model=gfs/valid_date=2024-03-10")
    data.put(FORECAST_BLOCKS, [*blocks, make.block("UGRD", 9)])
    latest_df = forecast_latest_upsert(spark, data.path, out)
    assert rows(latest_df.groupBy("value").count()) == [
        (0, 16),
        (1, 16),
        (2, 16),
        (9, 16),
    ]
    assert (
        files_before
        == list_parquet_files(out, "latest/model=gfs/valid_date=2024-03-10")
        != []
    )


def test_only_selected_forecast_hours_are_stored_and_checked_for_completeness(
    spark, data, out
):
    data.put(
        FORECAST_BLOCKS, [make.block("TMP", 1, "hrrr", fhr=fhr) for fhr in (0, 1, 2)]
    )
    report_df = hrrr_cycle_ingest(spark, data.path, out, forecast_hours=[0, 2, 6])
    assert rows(report_df, "files_processed", "missing_hours") == [(2, [6])]
    data.put(FORECAST_BLOCKS, [make.block("TMP", 1, "hrrr", fhr=6)])
    assert rows(hrrr_cycle_ingest(spark, data.path, out), "files_processed") == [(3,)]


def test_ingests_only_requested_data_and_records_failures(spark, data, out):
    write_feed_files(data, 1, 2)
    data.put(FORECAST_BLOCKS, [make.block("TMP", 1, fhr=fhr) for fhr in (6, 7)])
    request_params = [
        ("gfs", 0.5),
        ("gfs", 0),
        ("goes", 1.99),
        ("buoy", 1),
        ("hrrr", 1),
    ]
    data.put(
        SERVICE_REQUESTS,
        [
            make.request(i, "ingest", at(hour), source=name)
            for i, (name, hour) in enumerate(request_params)
        ],
    )
    assert rows(requested_feed_ingest(spark, data.path, out)) == [
        ("gfs", "", at(), 1, 2),
        ("goes", "16", at(1), 1, 1),
    ]
    failed_df = spark.read.parquet(f"{out}/results").where("NOT success")
    assert rows(failed_df, "request_id", "error") == [
        (3, "Unknown source: buoy"),
        (4, "No files downloaded"),
    ]
    for _ in range(2):
        requested_feed_ingest(
            spark, data.path, out, source="nexrad", time="2024-03-09T23:00", feed="tlx"
        )
    assert [
        spark.read.parquet(f"{out}/{source}").count()
        for source in ("gfs", "goes", "nexrad")
    ] == [1, 1, 2]


def test_incremental_qc_reprocesses_only_partitions_up_to_nearest_non_null_values(
    spark, data, out
):
    def make_daily_file(file_id, day, tmpf):
        return make.station_file(
            file_id,
            "valid,tmpf",
            f"2024-03-{day} 01:00,{tmpf}",
            fetched_at=at(24 * file_id),
        )

    def list_files_by_day():
        return {
            day: list_parquet_files(out, f"series/date=2024-03-{day}")
            for day in range(10, 20)
        }

    initial_batch = [
        make_daily_file(day, day, "M" if 12 < day < 17 else 50) for day in range(10, 20)
    ]
    data.put(STATION_FILES, initial_batch)
    station_ingest_with_qc(spark, data.path, out)
    files_before = list_files_by_day()
    data.put(STATION_FILES, [*initial_batch, make_daily_file(30, 16, 95)])
    assert_matches_sql(
        station_ingest_with_qc(spark, data.path, out),
        "station_ingest_with_qc",
        data.path,
    )
    assert [
        day for day, files in list_files_by_day().items() if files == files_before[day]
    ] == [10, 11, 18, 19]
    station_ingest_with_qc(spark, data.path, f"{out}-fresh")
    assert_same_rows(
        *(rows(spark.read.parquet(f"{root}/series")) for root in (out, f"{out}-fresh"))
    )


def test_request_reads_only_its_source_table(spark, tmp_path):
    data_dir, time = str(tmp_path), "2024-03-09T00:00"
    make.create_df(spark, RADAR_RAYS.schema, [make.ray(0, 45, [30.0])]).write.parquet(
        RADAR_RAYS.path(data_dir)
    )
    ingested_df = requested_feed_ingest(
        spark, data_dir, source="nexrad", time=time, feed="KTLX"
    )
    assert rows(ingested_df) == [("nexrad", "KTLX", at(), 1, 1)]
    unknown_source_df = requested_feed_ingest(spark, data_dir, source="buoy", time=time)
    assert (unknown_source_df.dtypes, rows(unknown_source_df)) == (
        ingested_df.dtypes,
        [],
    )


def test_single_request_predicates_are_pushed_down_to_scan(spark, data, monkeypatch):
    captured_dfs = []
    original_materialize = requested.materialize
    monkeypatch.setattr(
        requested,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    requested_feed_ingest(
        spark, data.path, source="nexrad", time="2024-03-09T23:00", feed="tlx"
    )
    query_plans = "".join(
        spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        for df in captured_dfs
    )
    assert (
        "EqualTo(station,KTLX)" in query_plans
        and "GreaterThanOrEqual(scan_ts,2024-03-09T00:00)" in query_plans
    )
    assert "forecast_blocks" not in query_plans
