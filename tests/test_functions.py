"""Test column expressions against hand-computed values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import INF, NAN
from tests.comparing import rows
from windrow.config.feeds import GFS, HRRR
from windrow.functions import (
    cycles,
    feed_paths,
    geo,
    labels,
    members,
    numbers,
    times,
    units,
)
from windrow.functions.times import time_literal
from windrow.session import overriding


@pytest.fixture
def evaluate(spark):
    def run(*expressions):
        (row,) = rows(
            spark.range(1).select(
                *(expr.alias(f"c{i}") for i, expr in enumerate(expressions))
            )
        )
        return list(row)

    return run


@pytest.mark.parametrize(
    ("convert", "pairs"),
    [
        (units.kelvin_to_celsius, {0: -273.15, 273.15: 0, 300: 26.85}),
        (units.kelvin_to_fahrenheit, {0: -459.67, 273.15: 32, 300: 80.33, 373.15: 212}),
        (units.fahrenheit_to_celsius, {-40: -40, 32: 0, 212: 100}),
        (units.mps_to_knots, {0: 0, 10: 19.4384}),
        (units.knots_to_mps, {19.4384: 10}),
        (units.mps_to_mph, {1: 2.23694, 10: 22.3694}),
        (units.hpa_to_inhg, {1013.25: 29.9212725, 500: 14.765}),
        (units.inches_to_mm, {2: 50.8}),
        (units.miles_to_km, {10: 16.09344}),
    ],
)
def test_unit_conversions(evaluate, convert, pairs):
    assert evaluate(*(convert(lit(float(value))) for value in pairs)) == pytest.approx(
        list(pairs.values())
    )


@pytest.mark.parametrize(
    ("model", "now", "expected"),
    [
        ("gfs", "2024-01-01 05:00", "2024-01-01 10:30"),
        ("gfs", "2024-01-01 00:00", "2024-01-01 10:30"),
        ("gfs", "2024-01-01 20:00", "2024-01-02 04:30"),
        ("hrrr", "2024-01-01 12:30", "2024-01-01 13:45"),
        ("hrrr", "2024-12-31 23:00", "2025-01-01 00:45"),
    ],
)
def test_next_publication_time(evaluate, model, now, expected):
    next_time = cycles.next_publication_time(lit(model), time_literal(now))
    assert evaluate(next_time) == [datetime.fromisoformat(expected)]


def test_current_gfs_cycle_advances_one_hour_early(evaluate):
    timestamps = [
        time_literal(f"2024-01-01 {hour:02d}:30") for hour in (4, 5, 10, 11, 17, 23)
    ]
    assert evaluate(
        *(F.hour(cycles.current_cycle(lit("gfs"), now)) for now in timestamps)
    ) == [0, 6, 6, 12, 18, 18]


def test_parse_cycle_time_accepts_only_scheduled_times():
    assert cycles.parse_cycle_time(HRRR, "2024-01-01T05:00") == datetime(2024, 1, 1, 5)
    for text in ("2024-01-01T05:00", "2024-01-01T06:30", "2024-01-01T06:00+02:00"):
        with pytest.raises(ValueError, match="no cycle of gfs"):
            cycles.parse_cycle_time(GFS, text)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_functions_are_independent_of_session_time_zone(spark, evaluate, zone):
    dst_gap_ts = time_literal("2024-03-10 02:30:00.25")
    with overriding(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(
            times.floor_time(dst_gap_ts, times.HOUR),
            times.bucket_to_timestamp(times.time_bucket_ceil(dst_gap_ts, 30), 30),
            times.from_instant(times.to_instant(dst_gap_ts)),
            times.parse_time(lit("2024070023000"), "yyyyDDDHHmmss"),
            times.format_timestamp(dst_gap_ts),
            times.format_date(dst_gap_ts, "yyyy/DDD"),
            times.floor_time(time_literal("1969-12-31 23:59:59.5"), times.MINUTE),
        ) == [
            datetime(2024, 3, 10, 2),
            datetime(2024, 3, 10, 2, 30, 30),
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 2, 30),
            "2024-03-10 02:30:00.250000",
            "2024/070",
            datetime(1969, 12, 31, 23, 59),
        ]


def test_parses_numbers_from_strings(evaluate):
    texts = [
        lit(text)
        for text in ("-.5e1", "7.", " 40.5°N", "4e", "NaN", "Infinity", "1d", "", "٣")
    ]
    assert evaluate(*map(numbers.decimal_number, texts)) == [
        -5,
        7,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(*map(numbers.leading_number, texts)) == [
        -5,
        7,
        40.5,
        4,
        None,
        None,
        1,
        None,
        None,
    ]


def test_converts_non_finite_values_to_null(evaluate):
    values = [lit(value).cast("double") for value in (1.0, NAN, -INF, None)]
    assert evaluate(*map(numbers.nan_to_null, values)) == [1, None, -INF, None]
    assert evaluate(*map(numbers.finite, values)) == [1, None, None, None]


def test_wind_direction_uses_meteorological_convention(evaluate):
    winds = (
        (0.0, -1.0),
        (-1.0, 0.0),
        (0.0, 1.0),
        (1.0, 0.0),
        (1.0, 1.0),
        (0.0, 0.0),
        (1e-300, -1.0),
    )
    assert evaluate(*(geo.wind_direction(lit(u), lit(v)) for u, v in winds)) == [
        0,
        90,
        180,
        270,
        225,
        0,
        0,
    ]


def test_nearest_cell_wraps_at_prime_meridian(evaluate):
    positions = ((90.0, -0.1), (0.0, -0.2), (-90.0, 180.0))
    indices = [
        index
        for lat, lon in positions
        for index in geo.nearest_cell(lit(lat), lit(lon), 4).values()
    ]
    assert evaluate(*indices) == [0, 0, 360, 1439, 720, 720]


def test_great_circle_distance_across_antimeridian(evaluate):
    assert evaluate(
        geo.great_circle_km(*map(lit, (0.0, 179.5, 0.0, -179.5)))
    ) == pytest.approx([111.195], abs=1e-3)


def test_normalizes_station_ids(evaluate):
    ids = {
        "jfk": "KJFK",
        "KJFK": "KJFK",
        "phnl": "PHNL",
        "KTampa": "KTAMPA",
        "LWX": "KLWX",
    }
    assert evaluate(*(feed_paths.station_id(lit(raw_id)) for raw_id in ids)) == list(
        ids.values()
    )


def test_label_parsing_handles_quoted_commas_and_similar_names(evaluate):
    text = lit('a=",mode=",b="x,y",mode="idle",xc="1"')
    assert evaluate(
        *(labels.label(name, text) for name in ("a", "b", "mode", "c"))
    ) == [",mode=", "x,y", "idle", ""]


def test_ranked_probability_score_matches_definition(evaluate):
    values, observed = [3.0, -1.0, 3.0, 8.5, 0.0], 2.0
    mean_abs_error = sum(abs(value - observed) for value in values) / 5
    mean_pairwise_diff = sum(abs(a - b) for a in values for b in values) / 25
    score = members.ranked_probability_score(
        members.valid_members(lit([*values, None, NAN])), lit(observed)
    )
    assert evaluate(score) == pytest.approx([mean_abs_error - mean_pairwise_diff / 2])
