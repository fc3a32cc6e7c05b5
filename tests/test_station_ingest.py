"""Tests for parsing and storing station CSV files. The malformed lines are synthetic test data."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.builders import CSV_HEADER, at, report, station_file
from tests.comparing import rows
from windrow.plans.stations import ingest
from windrow.sources import station_csv
from windrow.sources.tables import STATION_FILES, STATION_OBS


def test_rejected_lines_are_stored_with_reason(spark, data, out):
    lines = (
        "tmpf , valid,note",
        '50,2024-03-09 01:00,"a, ""b"""',
        "51,2024-03-09 02:00",
        "",
        "52,2024-02-30 00:00,",
    )
    files = [
        station_file(1, *lines, ""),
        station_file(2, "<html>", "<p>busy</p>"),
        station_file(3),
    ]
    data.put(STATION_FILES, files)
    for _ in range(2):
        observations_df = ingest.station_csv_ingest(spark, data.path, out)
    assert rows(observations_df, "station", "valid_ts", "temperature", "pressure") == [
        ("KAAA", at(1), 50, None)
    ]
    assert rows(
        spark.read.parquet(f"{out}/rejected"), "file_id", "line_no", "line", "reason"
    ) == [
        (1, 3, lines[2], "too_few_fields"),
        (1, 4, "", "blank_line"),
        (1, 5, lines[4], "bad_time"),
        (2, 2, "<p>busy</p>", "no_time_column"),
        (3, None, None, "no_data_lines"),
    ]
    stored_df = spark.read.parquet(f"{out}/observations/date=2024-03-09")
    assert stored_df.schema["wind_speed"].metadata == {
        "unit": "kt",
        "long_name": "Wind Speed",
    }


@pytest.mark.parametrize(("trace_value", "expected"), [(None, None), (0.001, 0.001)])
def test_trace_precipitation_maps_to_configured_value(data, trace_value, expected):
    files_df = data.put(
        STATION_FILES, [station_file(1, "valid,p01i,tmpf", "2024-03-09 01:00, T ,T")]
    )
    assert rows(
        station_csv.parse_lines(files_df, trace_value), "precipitation", "temperature"
    ) == [(expected, None)]


@pytest.mark.parametrize("extra_lines", [-1, 0, 1])
def test_no_lines_are_lost_at_chunk_boundaries(data, extra_lines):
    n_lines = 2 * station_csv.LINES_PER_BUNDLE + extra_lines
    lines = [f"2024-03-09 01:00,{i + 2}" for i in range(n_lines)]
    parsed_df = station_csv.parse_lines(
        data.put(STATION_FILES, [station_file(1, "valid,tmpf", *lines, "")])
    )
    assert rows(parsed_df, "line_no", "temperature") == [
        (i + 2, i + 2) for i in range(n_lines)
    ]


def test_reads_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "KJFK_20240309_20240310.csv").write_bytes(
        b"valid,note,tmpf\r\n2024-03-09 01:00,\xff,41\r\n"
    )
    (tmp_path / "nameless.csv").write_text("tmpf,valid\n42,2024-03-09 02:00")
    (tmp_path / "notes.txt").write_text("valid\n2024-03-09 03:00")
    parsed_df = station_csv.parse_lines(
        station_csv.read_station_folder(spark, str(tmp_path))
    )
    assert rows(parsed_df, "station", "valid_ts", "temperature") == [
        ("KJFK", at(1), 41),
        ("UNKNOWN", at(2), 42),
    ]


def test_batch_store_lists_stations_and_keeps_empty_groups(spark, data, out):
    csv_text = "valid\n2024-03-09 01:00"
    data.put(
        STATION_FILES,
        [
            station_file(1, csv_text),
            station_file(2, CSV_HEADER),
            station_file(3, csv_text, name="KBBB_1"),
        ],
    )
    groups_df = ingest.station_batch_store(spark, data.path, out)
    assert rows(groups_df, "station", "file_id", "is_empty") == [
        ("KAAA", 2, True),
        ("KBBB", 3, False),
    ]
    assert rows(spark.read.parquet(f"{out}/batches")) == [
        (2, ["KAAA", "KBBB"], date(2024, 3, 11))
    ]
    assert rows(spark.read.parquet(f"{out}/observations"), "station") == [("KBBB",)]


def test_upsert_preserves_other_partitions_and_prefers_newer_files(spark, data, out):
    def upsert(file_id, fetched_hour, *lines):
        data.put(
            STATION_FILES,
            [station_file(file_id, "valid,tmpf", *lines, fetched_at=at(fetched_hour))],
        )
        return rows(
            ingest.station_archive_upsert(spark, data.path, out),
            "valid_ts",
            "temperature",
            "action",
        )

    data.put(
        STATION_OBS,
        [report(1, at(-24), temperature=1.0), report(2, at(1), temperature=2.0)],
    )
    assert upsert(1, 50, "2024-03-09 01:00,M") == [
        (at(-24), 1, "kept"),
        (at(1), None, "updated"),
    ]
    original_files = sorted(Path(out, "archive/date=2024-03-08").iterdir())
    for _ in range(2):
        merged_rows = upsert(2, 49, "2024-03-09 01:00,7", "2024-03-09 02:00,8")
        assert merged_rows == [
            (at(-24), 1, "kept"),
            (at(1), None, "updated"),
            (at(2), 8, "inserted"),
        ]
    assert sorted(Path(out, "archive/date=2024-03-08").iterdir()) == original_files


def test_ingest_with_qc_is_idempotent(spark, data, out):
    lines = [
        f"2024-03-09 0{hour}:00,{value}"
        for hour, value in enumerate((1000, "M", 1004, 1020))
    ]
    no_station_file = station_file(2, "valid,mslp", *lines, name="x.csv")
    data.put(STATION_FILES, [station_file(1, "valid,mslp", *lines), no_station_file])
    for _ in range(2):
        counts_df = ingest.station_ingest_with_qc(spark, data.path, out)
    assert ("KAAA", "pressure", 4, 1, 1) in rows(counts_df)
    assert rows(spark.read.parquet(f"{out}/series"), "pressure.filled_value") == [
        (1000,),
        (1002,),
        (1004,),
        (1020,),
    ]
    assert (
        rows(spark.read.parquet(f"{out}/rejected"), "reason") == [("no_station",)] * 4
    )
    assert json.loads(Path(out, "run.json").read_text())["n_rejected_lines"] == 4


def test_gap_after_infinite_first_value_is_counted_as_filled(spark, data):
    lines = [
        f"2024-03-09 0{hour}:00,{value}"
        for hour, value in enumerate(("M", "1e999", "M", 50))
    ]
    data.put(STATION_FILES, [station_file(1, "valid,tmpf", *lines)])
    counts_df = ingest.station_ingest_with_qc(spark, data.path)
    assert rows(counts_df.where("variable = 'temperature'"), "n_filled") == [(1,)]
