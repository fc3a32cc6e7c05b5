"""Tests for retention, file selection and ingestion requests."""

import pytest

from tests import builders as make
from tests.builders import at, listed
from tests.comparing import rows
from windrow.operators import catalog
from windrow.plans.catalog.cycles import forecast_missing_files
from windrow.plans.catalog.files import radar_latest_files, retention_cleanup
from windrow.plans.ingestion.requests import ingest_run_report
from windrow.sources.tables import FILE_LISTING, SERVICE_REQUESTS


def test_retention_keeps_latest_cycles_and_is_idempotent(spark, data, out):
    paths = [
        make.gfs_path(at(hour), fhr) for hour in (0, 6, 24, 30, 96) for fhr in (0, 1)
    ]
    unrecognized_path = make.gfs_path(at(-48), 0) + ".tmp"
    data.put(FILE_LISTING, map(listed, [*paths, unrecognized_path]))
    deletions_df = retention_cleanup(spark, data.path, out)
    assert rows(deletions_df, "path", "cycle_rank") == list(zip(paths, (5, 5, 4, 4)))

    retained_paths = [
        path
        for (path,) in rows(spark.read.parquet(f"{out}/retention/verdict=keep"), "path")
    ]
    assert retained_paths == [unrecognized_path, *paths[4:]]
    data.put(FILE_LISTING, map(listed, retained_paths))
    assert rows(retention_cleanup(spark, data.path, out)) == []


def test_retention_skips_unconfigured_sources(spark, data, tmp_path):
    config_path = tmp_path / "retention.toml"
    config_path.write_text("[keep_cycles]\nhrrr = 1\n")
    data.put(
        FILE_LISTING,
        [
            listed(build_path(at(hour), 0))
            for build_path in (make.gfs_path, make.hrrr_path)
            for hour in (0, 6)
        ],
    )
    deletions_df = retention_cleanup(spark, data.path, retention_file=str(config_path))
    assert rows(deletions_df, "path") == [(make.hrrr_path(at(), 0),)]


@pytest.mark.parametrize("keep_cycles", [{"gfs": 0}, {"goes": -1}, {"buoy": 3}])
def test_retention_rejects_invalid_config(data, keep_cycles):
    with pytest.raises(ValueError, match="at least 1|Unknown source"):
        catalog.evaluate_retention(data.put(FILE_LISTING, []), keep_cycles)


def test_missing_files_include_cycles_with_no_files(spark, data):
    existing_paths = [
        make.hrrr_path(at(hour), fhr)
        for hour in (0, 2)
        for fhr in range(19)
        if (hour, fhr) != (2, 7)
    ]
    data.put(FILE_LISTING, map(listed, existing_paths))
    missing_df = forecast_missing_files(spark, data.path)
    assert rows(missing_df, "cycle_ts", "fhr") == [
        (at(1), fhr) for fhr in range(19)
    ] + [(at(2), 7)]
    missing_subset_df = forecast_missing_files(
        spark, data.path, hours={"hrrr": [0, 18]}
    )
    assert rows(missing_subset_df, "cycle_ts", "fhr") == [(at(1), 0), (at(1), 18)]


def test_radar_latest_files_returns_top_n_per_station_and_day(spark, data):
    data.put(
        FILE_LISTING, [listed(make.nexrad_path(at(hour))) for hour in (1, 2, 3, 3, 25)]
    )
    latest_df = radar_latest_files(spark, data.path, per_station=2)
    assert rows(latest_df, "scan_ts", "n_candidates") == [
        (at(2), 3),
        (at(3), 3),
        (at(25), 1),
    ]


def test_run_report_writes_one_result_per_request(spark, data, out):
    volume_paths = [make.nexrad_path(at(hour)) for hour in (1, 23)]
    data.put(FILE_LISTING, map(listed, volume_paths * 2))
    request_params = [
        ("nexrad", ["tlx"]),
        ("nexrad", None),
        ("gfs", None),
        (None, None),
    ]
    requests = [
        make.request(i, "ingest", source=source, feeds=feeds, bucket="mirror")
        for i, (source, feeds) in enumerate(request_params)
    ]
    data.put(SERVICE_REQUESTS, requests)
    ingest_run_report(spark, data.path, out)
    assert rows(
        spark.read.parquet(f"{out}/results"),
        "request_id",
        "store_path",
        "error",
        "files",
    ) == [
        (0, "nexrad/2024/03/09/tlx/", None, volume_paths),
        (1, "nexrad/2024/03/09/KTLX/", None, volume_paths),
        (2, "gfs/2024/03/09/00z.zarr", "No files downloaded", []),
        (3, "", "Unknown source: None", []),
    ]
