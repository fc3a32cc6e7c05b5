"""Test the ML models for holdout accuracy and for leakage of holdout data into predictions."""

import math
from itertools import permutations
from random import Random

import numpy as np
import pytest

from tests import awkward
from tests import builders as make
from tests.builders import NAN, at
from tests.comparing import assert_same_rows, rows, run_sql
from windrow import registry
from windrow.models import outage_risk
from windrow.plans.learning import calibration, nowcast
from windrow.sources import files
from windrow.sources.tables import (
    ENSEMBLE_FORECASTS,
    FORECAST_BLOCKS,
    RADAR_RAYS,
    STATION_OBS,
    TERRAIN_CELLS,
)

HOURS = range(41)


def columns(df, *names):
    return np.array(rows(df, *names), dtype=float).T


def test_bias_correction_outperforms_raw_forecast(spark, sample_data, out):
    result = calibration.forecast_bias_correction(
        spark, str(sample_data / "sf0.01"), out
    )
    raw, observed, corrected = columns(result, "raw_c", "observed_c", "corrected_c")
    errors = np.abs(raw - observed).mean(), np.abs(corrected - observed).mean()
    assert errors[1] < 0.7 * errors[0]
    assert_same_rows(
        rows(spark.read.parquet(f"{out}/scores"), "raw_mae", "corrected_mae"), [errors]
    )


def test_prediction_intervals_are_narrow_with_about_80_percent_coverage(
    spark, sample_data
):
    result = calibration.ensemble_spread_calibration(spark, str(sample_data / "sf0.1"))
    mean, observed, low, high = columns(result, "mean_value", "observed", "q10", "q90")
    assert (low <= high).all()
    assert 0.75 < ((low <= observed) & (observed <= high)).mean() < 0.85
    assert (high - low).mean() < 1.2 * np.ptp(np.quantile(observed - mean, [0.1, 0.9]))


def test_calibrated_rain_probability_outperforms_raw_and_constant_baselines(
    spark, sample_data
):
    result = calibration.rain_probability_calibration(spark, str(sample_data / "sf0.1"))
    raw, rained, calibrated = columns(
        result, "raw_probability", "rained", "probability"
    )
    assert ((calibrated >= 0) & (calibrated <= 1)).all()
    assert ((calibrated - rained) ** 2).mean() < min(
        ((raw - rained) ** 2).mean(), rained.var()
    )


@pytest.mark.parametrize(
    ("job", "source", "values", "condition"),
    [
        (
            calibration.forecast_bias_correction,
            "forecast_observation_pairs",
            "tmp - 273.15 AS raw_c, (temperature - 32) * 5 / 9 AS observed_c",
            "model = 'gfs' AND isfinite(tmp) AND isfinite(temperature)",
        ),
        (
            calibration.ensemble_spread_calibration,
            "ensemble_cases",
            "list_avg(usable) AS mean_value, observed",
            "variable = 'temperature'",
        ),
        (
            calibration.rain_probability_calibration,
            "ensemble_cases",
            "len(list_filter(usable, lambda m: m > 0)) / n AS raw_probability, observed > 0 AS rained",
            "variable = 'precipitation'",
        ),
    ],
    ids=["bias", "intervals", "rain"],
)
def test_holdout_set_is_second_half_of_time_range(
    spark, data, job, source, values, condition
):
    awkward.write_edge_case_tables(data)
    holdout_sql = f"""
        SELECT station, cycle_ts, fhr, {values}
        FROM (SELECT *, epoch(cycle_ts + to_hours(fhr)) AS t FROM ({registry.sql(source)}))
        WHERE {condition}
        QUALIFY t > (min(t) OVER () + max(t) OVER ()) / 2
    """
    expected = run_sql(holdout_sql, data.path)
    assert expected.num_rows > 5
    assert_same_rows(
        rows(job(spark, data.path), *expected.column_names), rows(expected)
    )


@pytest.mark.parametrize(
    ("job", "learned"),
    [
        (calibration.forecast_bias_correction, ["corrected_c"]),
        (calibration.ensemble_spread_calibration, ["q10", "q90"]),
        (calibration.rain_probability_calibration, ["probability"]),
    ],
)
def test_holdout_observations_do_not_leak_into_predictions(spark, data, job, learned):
    rng = Random(2)
    station_hours = [("KAAA", hour) for hour in HOURS] + [("KNEW", 30)]
    data.put(
        FORECAST_BLOCKS,
        [make.block("TMP", rng.uniform(270, 290), fhr=hour) for hour in HOURS],
    )
    ensembles = [
        make.ensemble(
            name,
            [NAN, *rng.choices((0, 1, 50), k=hour % 5 + 1)],
            station=station,
            fhr=hour,
        )
        for station, hour in station_hours
        for name in ("temperature", "precipitation")
    ]
    data.put(ENSEMBLE_FORECASTS, ensembles)

    predictions = []
    for shift in (0, 40):
        values = [
            (station, hour, hour % 3 + shift * (hour > 20))
            for station, hour in station_hours
        ]
        observations = [
            make.report(
                i,
                at(hour),
                station,
                lat=40.0,
                lon=-100.0,
                temperature=40.0 + value,
                precipitation=value,
            )
            for i, (station, hour, value) in enumerate(values)
        ]
        data.put(STATION_OBS, observations)
        predictions.append(rows(job(spark, data.path), "station", "fhr", *learned))
    assert [row[:2] for row in predictions[0]] == station_hours[21:]
    assert all(math.isfinite(value) for row in predictions[0] for value in row[2:])
    assert_same_rows(*predictions)


def test_outage_model_applies_training_load_limit_at_inference(spark, out):
    weather_schema = "wind_mps double, rain_mm_h double, temperature_c double, elevation double, ruggedness double"
    storms = [
        {"wind_mps": load * outage_risk.DAMAGING_WIND_MPS, "failed": load > 3}
        for load in (3, 4, 5)
    ]
    train_df = make.create_df(
        spark, f"{weather_schema}, failed boolean", storms
    ).coalesce(1)
    outage_risk.train(train_df, f"{out}/model", largest_load=4.0)
    below_limit, at_limit, above_limit = columns(
        outage_risk.predict(train_df, f"{out}/model"), "wind_mps", "risk"
    )[1]
    assert below_limit < 0.5 < at_limit == above_limit


def test_nowcast_outperforms_persistence_and_constant_baselines(
    spark, sample_data, out
):
    result = nowcast.radar_echo_nowcast(spark, str(sample_data / "sf0.1"), out).dropna()
    echo_now, echo_later, prob = columns(
        result, "echo_now", "echo_later", "probability"
    )
    assert ((prob - echo_later) ** 2).mean() < min(
        0.85 * ((echo_now - echo_later) ** 2).mean(), echo_later.var()
    )
    assert rows(spark.read.parquet(f"{out}/scores"), "lead_minutes") == [(30,), (60,)]


def test_nowcast_ignores_future_scans_and_is_reproducible_from_saved_model(
    spark, data, out
):
    def write_scans(future_dbz):
        echoes = [30 * (slot % 3 == 0) for slot in range(11)] + [future_dbz] * 9
        data.put(
            RADAR_RAYS,
            [
                make.ray(0, 0, [dbz, None], scan_ts=at(slot / 2))
                for slot, dbz in enumerate(echoes)
            ],
        )

    def predict_first_holdout_slot(*args, **kwargs):
        result = nowcast.radar_echo_nowcast(spark, data.path, *args, **kwargs)
        return rows(
            result.where(f"slot_ts = '{at(5)}'"),
            "lead_minutes",
            "echo_later",
            "probability",
        )

    write_scans(NAN)
    dry_rows = predict_first_holdout_slot(out)
    write_scans(20)
    expected_wet_rows = [
        (lead, not echo_later, prob) for lead, echo_later, prob in dry_rows
    ]
    assert [row[:2] for row in dry_rows] == [(30, False), (60, False)]
    assert (
        predict_first_holdout_slot()
        == predict_first_holdout_slot(model_dir=f"{out}/model")
        == expected_wet_rows
    )


WEATHER_SCHEMA = "wind_mps double, rain_mm_h double, temperature_c double, elevation double, ruggedness double"


@pytest.fixture(scope="module")
def outage_models(spark, tmp_path_factory):
    """Return a directory with an outage model trained on data where failures rise with wind, rain and elevation."""
    rng = Random(1)
    models_dir = str(tmp_path_factory.mktemp("models"))
    features = [
        (rng.uniform(0, 30), rng.uniform(0, 35), 9.0, rng.uniform(0, 2000), 100.0)
        for _ in range(300)
    ]
    examples = [
        (*row, row[0] / 17 + row[1] / 20 + row[3] / 2000 > rng.uniform(1.5, 3))
        for row in features
    ]
    outage_risk.train(
        make.create_df(spark, f"{WEATHER_SCHEMA}, failed boolean", examples).coalesce(
            1
        ),
        f"{models_dir}/outage_risk_model/model",
    )
    return models_dir


def test_contributions_match_shapley_values(spark, outage_models):
    model_path = f"{outage_models}/outage_risk_model/model"
    orders = list(permutations(outage_risk.FEATURES_BY_CAUSE))
    storm = {
        "wind_mps": 25.0,
        "rain_mm_h": 6.0,
        "temperature_c": 4.0,
        "elevation": 300.0,
        "ruggedness": 50.0,
    }
    subsets = [order[:size] for order in orders for size in range(4)]
    inputs = [
        {
            name: storm[name]
            for cause in subset
            for name in outage_risk.FEATURES_BY_CAUSE[cause]
        }
        for subset in subsets
    ]
    cells_df = make.create_df(
        spark,
        f"id int, {WEATHER_SCHEMA}",
        [{"id": i, **row} for i, row in enumerate(inputs)],
    )
    risks = columns(outage_risk.predict(cells_df, model_path), "id", "risk")[1].reshape(
        -1, 4
    )
    shapley_values = [
        np.mean(
            [np.diff(risks)[i, order.index(cause)] for i, order in enumerate(orders)]
        )
        for cause in orders[0]
    ]

    actual = rows(
        outage_risk.explain(cells_df.where("id IN (0, 3)"), model_path),
        "id",
        *outage_risk.EXPLANATION_COLUMN_TYPES,
    )
    baseline, storm_risk = risks[0, [0, 3]]
    assert_same_rows(
        actual,
        [
            (0, baseline, baseline, 0, 0, 0, None),
            (3, storm_risk, baseline, *shapley_values, "wind"),
        ],
    )
