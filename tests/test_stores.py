"""Tests for the on-disk output of the storage jobs, including reruns and crash recovery."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import builders as make
from tests.builders import NAN, at, create_df
from tests.comparing import rows
from windrow import workspace
from windrow.operators import grids, satellite
from windrow.plans.catalog.files import catalog_parse
from windrow.plans.forecasts.ingest import (
    forecast_latest_upsert,
    gfs_cycle_ingest,
    hrrr_cycle_ingest,
)
from windrow.plans.imagery.satellite import satellite_band_stack, satellite_image_ingest
from windrow.plans.ingestion.all_sources import all_sources_ingest
from windrow.sources import stores
from windrow.sources.tables import (
    FILE_LISTING,
    FORECAST_BLOCKS,
    RADAR_RAYS,
    SATELLITE_TILES,
    STATION_FILES,
)


def test_unmanaged_directory_is_never_overwritten(spark, data, out):
    unmanaged_file = Path(out, "catalog/notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="not written by windrow"):
        catalog_parse(spark, data.path, out)
    assert unmanaged_file.read_text() == "keep me"


def test_merge_interrupted_during_publish_loses_no_data(spark, out, monkeypatch):
    def merge(*updates):
        updates_df = create_df(spark, "part int, key string, version int", updates)
        stores.merge_into(
            out,
            updates_df,
            ["part"],
            lambda combined_df: combined_df.groupBy("part", "key").agg(max_version),
        )
        return rows(stores.read_with_schema_of(updates_df, out))

    def delete_partition_then_fail(staged, path, *args, **kwargs):
        if path != out:
            return original_save(staged, path, *args, **kwargs)
        for file in Path(out, "part=1").glob("*.parquet"):
            file.unlink()
        raise InterruptedError

    max_version = F.max("version").alias("version")
    original_save = stores._save
    merge((1, "old", 1), (1, "changed", 1), (2, "other", 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores, "_save", delete_partition_then_fail)
        merge((1, "changed", 2))
    assert merge((3, "new", 1)) == [
        (1, "changed", 2),
        (1, "old", 1),
        (2, "other", 1),
        (3, "new", 1),
    ]


def test_forecast_store_round_trips_only_valid_cells(spark, data, out):
    valid_block = make.block(
        "TMP",
        lambda i, j: NAN if i == j else 10 * i + j,
        cycle_ts=at(6),
        lat_idx0=176,
        lon_idx0=360,
    )
    data.put(
        FORECAST_BLOCKS,
        [
            valid_block,
            valid_block,
            {**valid_block, "fhr": 385},
            {**valid_block, "cycle_ts": at(3)},
        ],
    )
    chunks_df = gfs_cycle_ingest(spark, data.path, out)
    assert rows(chunks_df, "store_path", "chunk_lat", "chunk_lon") == [
        ("gfs/2024/03/09/06z.zarr", 0, 1)
    ]
    stored_df = spark.read.parquet(
        stores.resolve_store_path(out, "gfs/2024/03/09/06z.zarr")
    )
    assert rows(grids.explode_to_cells(stored_df), "lat_idx", "lon_idx", "value") == [
        (176 + i, 360 + j, None if i == j else 10 * i + j)
        for i in range(4)
        for j in range(4)
    ]
    assert rows(stored_df, "cells")[0][0][0] == [None, 1, 2, 3]
    assert rows(spark.read.parquet(f"{out}/gfs_rejected"), "reason") == [
        ("hour_out_of_range",),
        ("unscheduled_cycle",),
    ]


def test_rerunning_one_cycle_overwrites_only_that_cycle(spark, data, out):
    data.put(
        FORECAST_BLOCKS,
        [make.block("TMP", 1, "hrrr", cycle_ts=at(hour)) for hour in (1, 2)],
    )
    hrrr_cycle_ingest(spark, data.path, out)
    data.put(
        FORECAST_BLOCKS,
        [make.block("TMP", 1, "hrrr", cycle_ts=at(hour), fhr=18) for hour in (1, 2)],
    )
    report_df = hrrr_cycle_ingest(spark, data.path, out, cycle="2024-03-09T02:00")
    assert rows(report_df, "cycle_ts", "files_processed", "missing_hours") == [
        (at(2), 1, list(range(18)))
    ]
    assert rows(spark.read.parquet(f"{out}/hrrr"), "cycle_ts", "fhr") == [
        (at(1), 0),
        (at(2), 18),
    ]


@pytest.mark.parametrize("order", [(0, 6, 6), (6, 0, 0)])
def test_upsert_keeps_latest_forecast_regardless_of_arrival_order(
    spark, data, out, order
):
    value_fn_by_cycle = {0: lambda i, j: 1, 6: lambda i, j: 2 if i else NAN}
    for hour in order:
        data.put(
            FORECAST_BLOCKS,
            [
                make.block(
                    "TMP", value_fn_by_cycle[hour], cycle_ts=at(hour), fhr=12 - hour
                )
            ],
        )
        latest_df = forecast_latest_upsert(spark, data.path, out)
    assert rows(latest_df, "fhr", "value") == [(6, 2)] * 12 + [(12, 1)] * 4


def test_latest_forecast_upsert_bounds_rows_per_task_on_write_and_merge(
    spark, data, out, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 64)
    for hour in (0, 6):
        cycle = {"cycle_ts": at(hour), "fhr": 12 - hour}
        data.put(
            FORECAST_BLOCKS,
            [make.block("TMP", hour, lon_idx0=4 * i, **cycle) for i in range(96)],
        )
        assert (
            rows(forecast_latest_upsert(spark, data.path, out), "value")
            == [(hour,)] * 96 * 16
        )
        rows_per_file_df = (
            spark.read.parquet(f"{out}/latest").groupBy("_metadata.file_name").count()
        )
        assert max(rows(rows_per_file_df, "count")) <= (96,)


def test_tile_spanning_chunk_boundaries_keeps_all_pixels(spark, data, out):
    tile = make.tile(make.goes_path(), 496, 496, DQF=0, Rad=lambda i, j: 10 * i + j)
    data.put(SATELLITE_TILES, [tile, make.tile(make.goes_path(band=2))])
    for _ in range(2):
        chunks_df = satellite_image_ingest(spark, data.path, out)
    assert rows(chunks_df, "chunk_y", "chunk_x", "n_pixels") == [
        (0, 0, 16),
        (0, 1, 16),
        (1, 0, 16),
        (1, 1, 16),
    ]
    pixels_df = satellite.explode_to_pixels(
        spark.read.parquet(stores.resolve_store_path(out, "goes/16/2024/03/09/CONUS/"))
    )
    assert rows(pixels_df, "y", "x", "value") == [
        (496 + i, 496 + j, 10 * i + j) for i in range(8) for j in range(8)
    ]
    assert rows(spark.read.parquet(f"{out}/goes_rejected"), "reason") == [
        ("no_variables",)
    ]


def test_band_stack_records_source_files(spark, data, out):
    original_path = make.goes_path(13)
    reprocessed_path = make.goes_path(13, made=9)
    other_band_path = make.goes_path(2)
    data.put(
        SATELLITE_TILES,
        [
            make.tile(original_path, Rad=1),
            make.tile(reprocessed_path, Rad=2),
            make.tile(other_band_path, CMI=NAN),
        ],
    )
    assert (
        rows(satellite_band_stack(spark, data.path, out), "bands", "band_values")
        == [([2, 13], [None, 2])] * 64
    )
    assert rows(spark.read.parquet(f"{out}/stack_sources"), "band", "path") == [
        (2, other_band_path),
        (13, reprocessed_path),
    ]


def test_catalog_writes_malformed_paths_to_separate_partition(spark, data, out):
    data.put(
        FILE_LISTING, [make.listed(make.nexrad_path(at(1))), make.listed("notes.txt")]
    )
    catalog_parse(spark, data.path, out)
    radar_files_df = spark.read.parquet(
        f"{out}/catalog/well_formed=true/source=nexrad/date=2024-03-09"
    )
    assert rows(radar_files_df, "feed") == [("KTLX",)]
    assert rows(spark.read.parquet(f"{out}/catalog/well_formed=false"), "path") == [
        ("notes.txt",)
    ]


def test_source_failure_is_isolated_and_retried_on_restart(spark, data, out):
    data.put(FORECAST_BLOCKS, [make.block("TMP", 1)])
    data.put(STATION_FILES, [make.station_file(1)])
    # Simulate a corrupt table.
    Path(RADAR_RAYS.path(data.path)).write_text("this is no Parquet file")
    run_options = {"sources": ["gfs", "nexrad", "asos"], "run_id": "nightly"}
    assert rows(all_sources_ingest(spark, data.path, out, **run_options), "source") == [
        ("asos",),
        ("gfs",),
    ]
    assert not json.loads(Path(out, "runs/nightly/results/nexrad.json").read_text())[
        "success"
    ]

    original_gfs_files = sorted(Path(out, "gfs").rglob("*.parquet"))
    data.put(RADAR_RAYS, [make.ray(0, 0, None)] * 2)
    listing_df = all_sources_ingest(spark, data.path, out, **run_options)
    assert rows(listing_df, "source", "n_records") == [
        ("asos", 1),
        ("gfs", 1),
        ("nexrad", 1),
    ]
    assert sorted(Path(out, "gfs").rglob("*.parquet")) == original_gfs_files
    for (store_path,) in rows(listing_df, "store_path"):
        assert (
            spark.read.parquet(stores.resolve_store_path(out, store_path)).count() == 1
        )


def test_ingest_raises_when_all_sources_fail(spark, data, out):
    Path(out, "gfs").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="No source could be ingested"):
        all_sources_ingest(spark, data.path, out, sources=["gfs"], run_id="first")
    assert (
        "not written by windrow"
        in json.loads(Path(out, "runs/first/results/gfs.json").read_text())["error"]
    )


def test_tile_without_date_is_written_to_null_partition(spark, data, out):
    data.put(
        SATELLITE_TILES,
        [make.tile(make.goes_path(), Rad=1), make.tile("goes/stray.nc", Rad=2)],
    )
    assert rows(
        all_sources_ingest(spark, data.path, out, sources=["goes"]), "n_records"
    ) == [(1,)]
    assert rows(spark.read.parquet(f"{out}/goes"), "year", "reason") == [
        (None, "malformed_path"),
        (2024, None),
    ]


def test_unknown_source_raises_before_writing_output(spark, data, out):
    with pytest.raises(ValueError, match="Unknown source: buoy"):
        all_sources_ingest(spark, data.path, out, sources=["gfs", "buoy"])
    assert not Path(out).exists()
