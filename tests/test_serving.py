"""Tests for point forecasts, radar region summaries and forecast domain subsets."""

from random import Random

import pytest

from tests import builders as make
from tests.builders import at, request
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from windrow import workspace
from windrow.operators import radar_regions
from windrow.plans.forecasts.fields import forecast_domain_subset
from windrow.plans.serving import answers
from windrow.session import overriding
from windrow.sources.tables import FORECAST_BLOCKS, RADAR_RAYS, SERVICE_REQUESTS


def test_point_forecast_uses_only_latest_started_cycle(spark, data, out):
    older_blocks = [make.block("TMP", 250, fhr=fhr) for fhr in (7, 8)]
    fields = {"TMP": 300, "UGRD": 10, "VGRD": 0}
    current_blocks = [
        make.block(name, value, cycle_ts=at(6), fhr=1) for name, value in fields.items()
    ]
    data.put(
        FORECAST_BLOCKS,
        [*older_blocks, *current_blocks, make.block("TMP", 200, cycle_ts=at(12))],
    )
    requests = [
        request(i, "forecast", at(7.5), place="home", lat=lat, lon="-100")
        for i, lat in enumerate(("40°", "91"))
    ]
    data.put(SERVICE_REQUESTS, requests)

    hourly_df = answers.point_forecast(spark, data.path, out)
    assert_same_rows(
        rows(hourly_df, "hour", "temperature_f"),
        [(0, 80.33)] + [(hour, None) for hour in range(1, 24)],
    )
    stored_df = spark.read.parquet(f"{out}/answers")
    assert rows(stored_df, "location", "current.wind_direction") == [
        ({"name": "home", "lat": 40, "lon": -100}, 270)
    ]
    assert rows(spark.read.parquet(f"{out}/rejected"), "request_id", "error") == [
        (1, "out_of_range")
    ]


def test_forecast_document_rolls_over_hour_and_day_at_midnight(spark, data):
    fields = [
        ("TMP", 22, 280),
        ("TMP", 23, 290),
        ("TMP", 24, 300),
        ("PRATE", 22, 0),
        ("PRATE", 23, 0.5),
    ]
    data.put(
        FORECAST_BLOCKS,
        [make.block(name, value, fhr=fhr) for name, fhr, value in fields] * 2,
    )
    request_times = [at(24, microseconds=-1), at(24), at(microseconds=-1)]
    data.put(
        SERVICE_REQUESTS,
        [
            request(i, "forecast", ts, lat="40", lon="-100")
            for i, ts in enumerate(request_times)
        ],
    )

    before, after = (
        answers.point_forecast_documents(spark, data.path)
        .orderBy("request_id")
        .collect()
    )
    assert [(len(doc.hourly), len(doc.daily)) for doc in (before, after)] == [
        (24, 7)
    ] * 2
    assert [doc.current.valid_ts for doc in (before, after)] == [at(23), at(24)]
    assert [hour.temperature_f for hour in before.hourly[:3]] == pytest.approx(
        [62.33, 80.33, None]
    )
    assert [hour.temperature_f for hour in after.hourly[:2]] == pytest.approx(
        [80.33, None]
    )
    assert before.daily[0][2:] == pytest.approx((62.33, 44.33, 50))
    assert (
        before.daily[1][2:] == after.daily[0][2:] == pytest.approx((80.33, 80.33, None))
    )
    assert after.daily[1][1:] == (at(48).date(), None, None, None)


def test_newer_empty_volume_supersedes_earlier_echoes(spark, data, out):
    data.put(
        RADAR_RAYS,
        [
            make.ray(0, 0, [10, 30, 50], first_gate_m=0),
            make.ray(0, 0, None, scan_ts=at(100)),
        ],
    )
    boxes = [
        (at(99), "-100,40,-100,40.01"),
        (at(100), "-180,-90,180,90"),
        (at(-1), "-101,39,-99,41"),
        (at(), "1,2"),
    ]
    data.put(
        SERVICE_REQUESTS,
        [request(i, "radar", ts, bbox=bbox) for i, (ts, bbox) in enumerate(boxes)],
    )
    assert rows(answers.radar_region_summary(spark, data.path, out)) == [
        (0, 1, 2, 10, 30, at(), "available"),
        (1, 0, 0, None, None, None, "unavailable"),
        (2, 0, 0, None, None, None, "unavailable"),
    ]
    assert rows(spark.read.parquet(f"{out}/rejected"), "request_id", "error") == [
        (3, "invalid_bbox")
    ]


def test_skewed_volume_requests_are_split_without_shuffling_gates(
    spark, data, monkeypatch
):
    monkeypatch.setattr(radar_regions, "BOXES_PER_SHARE", 7)
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 10_000)
    rng = Random(1)
    rays = [
        make.ray(70 * i, 9 * i + 1, rng.choices([None, *range(60)], k=90))
        for i in range(40)
    ]
    data.put(RADAR_RAYS, rays * 2)
    squares = [
        (rng.uniform(-101.5, -99.5), rng.uniform(39, 40.5), rng.uniform(0, 2))
        for _ in range(30)
    ]
    boxes = [
        f"{west},{south},{west + side},{south + side}" for west, south, side in squares
    ]
    data.put(
        SERVICE_REQUESTS,
        [request(i, "radar", bbox=bbox) for i, bbox in enumerate(boxes * 2)],
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        summary_df = answers.radar_region_summary(spark, data.path)
        assert_matches_sql(summary_df, "radar_region_summary", data.path)
        plan_lines = (
            summary_df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
    assert not [
        line
        for line in plan_lines
        if "Exchange" in line and ("patch_y" in line or "cell_y" in line)
    ]


def test_latest_source_state_also_writes_source_catalog(spark, data, out):
    answers.latest_source_state(spark, data.path, out)
    source_types = dict(
        rows(spark.read.parquet(f"{out}/sources"), "source", "source_type")
    )
    assert source_types == {
        "gfs": "nwp",
        "hrrr": "nwp",
        "goes": "satellite",
        "nexrad": "radar",
        "asos": "ground",
    }


def test_unknown_domain_falls_back_to_conus(spark, data):
    data.put(
        FORECAST_BLOCKS, [make.block("HGT", 1, level_hpa=400), make.block("TMP", 1)]
    )
    subset_df = forecast_domain_subset(
        spark,
        data.path,
        domains=["Mars", "CONUS", "HI"],
        variables=["HGT"],
        levels=[400],
    )
    assert rows(subset_df, "domain", "variable") == [("CONUS", "HGT")] * 16


def test_custom_bbox_can_cross_antimeridian(spark, data):
    data.put(
        FORECAST_BLOCKS,
        [make.block("TMP", 1, "hrrr", lon_idx0=8 * degree) for degree in (0, 179, 180)],
    )
    subset_df = forecast_domain_subset(
        spark, data.path, model="hrrr", bbox=[179.8, 180.125, 40, 41]
    )
    assert rows(subset_df, "lat", "lon") == [(40, -180), (40, -179.875), (40, 179.875)]
