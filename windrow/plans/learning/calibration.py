"""Jobs that calibrate forecasts against historical station observations.

Each job trains on the earlier half of the time range, saves the ``model``, predicts the later half with the
saved model, and writes ``scores`` for both the calibrated and the raw forecast.

To keep sensor spikes from skewing a model, training only counts errors up to the limits passed as job options and
documented in the model modules. Pass ``math.inf``, or 1e999 on the command line, to disable a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from windrow.models import rain_chance, temperature_bias, temperature_intervals
from windrow.models.training import later_half, unpredicted
from windrow.operators.quantiles import GRID_LIMIT
from windrow.sources.stores import write_table
from windrow.sources.tables import ENSEMBLE_FORECASTS, FORECAST_BLOCKS, STATION_OBS
from windrow.workspace import materialize, resolve_output_root

CASE_KEY = ("station", "cycle_ts", "fhr")


class CalibrationModel(Protocol):
    """Interface that a ``windrow.models`` module must implement to be used by these jobs."""

    def train(self, training: DataFrame, path: str, **limits: float) -> None: ...

    def predict(self, forecasts: DataFrame, path: str) -> DataFrame: ...

    def scores(self, predictions: DataFrame) -> DataFrame: ...


def forecast_bias_correction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    error_limit_c: float = temperature_bias.ERROR_LIMIT_C,
    quantile_limit: float = GRID_LIMIT,
) -> DataFrame:
    """Fit the global model's temperature bias per station and apply the correction to later forecasts."""
    root = resolve_output_root(spark, output_dir, "forecast_bias_correction")
    examples = temperature_bias.cases(
        FORECAST_BLOCKS.read(spark, data_dir), STATION_OBS.read(spark, data_dir)
    )
    limits = {"error_limit_c": error_limit_c, "quantile_limit": quantile_limit}
    return _calibrate(
        temperature_bias,
        examples,
        root,
        ["raw_c", "observed_c"],
        ["corrected_c"],
        **limits,
    )


def ensemble_spread_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    largest_error: float = temperature_intervals.LARGEST_ERROR,
    smallest_size: float = temperature_intervals.SMALLEST_SIZE,
    quantile_limit: float = GRID_LIMIT,
) -> DataFrame:
    """Calibrate ensemble spread against observed error and predict 80% temperature intervals for later forecasts."""
    root = resolve_output_root(spark, output_dir, "ensemble_spread_calibration")
    examples = temperature_intervals.cases(
        ENSEMBLE_FORECASTS.read(spark, data_dir), STATION_OBS.read(spark, data_dir)
    )
    limits = {
        "largest_error": largest_error,
        "smallest_size": smallest_size,
        "quantile_limit": quantile_limit,
    }
    return _calibrate(
        temperature_intervals,
        examples,
        root,
        ["mean_value", "observed"],
        ["q10", "q90"],
        **limits,
    )


def rain_probability_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the ensemble's rain probability against observed rain and apply the calibration to later forecasts."""
    root = resolve_output_root(spark, output_dir, "rain_probability_calibration")
    examples = rain_chance.build_examples(
        ENSEMBLE_FORECASTS.read(spark, data_dir), STATION_OBS.read(spark, data_dir)
    )
    return _calibrate(
        rain_chance, examples, root, ["raw_probability", "rained"], ["probability"]
    )


def _calibrate(
    model: CalibrationModel,
    examples: DataFrame,
    root: str,
    passthrough_cols: Sequence[str],
    prediction_cols: Sequence[str],
    **limits: float,
) -> DataFrame:
    examples = materialize(examples)
    is_held_out = later_half(examples, "forecast_ts")
    if is_held_out is None:
        predictions = unpredicted(examples, **dict.fromkeys(prediction_cols, "double"))
    else:
        model.train(examples.where(~is_held_out), f"{root}/model", **limits)
        predictions = model.predict(examples.where(is_held_out), f"{root}/model")
    write_table(model.scores(predictions), f"{root}/scores")
    return predictions.select(*CASE_KEY, *passthrough_cols, *prediction_cols)
