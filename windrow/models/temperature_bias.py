"""Bias-correct temperature forecasts at stations, in the style of model output statistics (MOS).

Most of the error is station-specific, because a station's elevation and surroundings differ from its grid cell's.
Each station gets an offset, and a regression on lead time, time of day and the raw forecast fits the residual.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, hour, log1p, radians, sin

from windrow.config.feeds import GFS
from windrow.functions import units
from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.numbers import clamp, is_finite
from windrow.models.training import fit_and_save, with_features
from windrow.operators import verification
from windrow.operators.quantiles import GRID_LIMIT, gridded_quantile
from windrow.sources.stores import write_table

# Errors further than this from the median, in °C, are treated as sensor spikes and clipped.
ERROR_LIMIT_C = 5.0
# Shrink each station's offset toward zero by adding this many pseudo-observations with no station-specific error.
PRIOR_CASES = 3


def cases(blocks: DataFrame, observations: DataFrame) -> DataFrame:
    """Pair GFS temperatures (``raw_c``) with observations (``observed_c``), keeping rows where both are finite."""
    temperature_cols = aliased_columns(
        raw_c=units.kelvin_to_celsius("TMP"),
        observed_c=units.to_metric_units("temperature"),
    )
    return (
        verification.pair_grid_with_observations(
            blocks, observations, ["TMP"], ["temperature"], [GFS]
        )
        .select("station", "cycle_ts", "fhr", "forecast_ts", "lon", *temperature_cols)
        .where(is_finite("raw_c") & is_finite("observed_c"))
    )


def train(
    training_df: DataFrame,
    path: str,
    error_limit_c: float = ERROR_LIMIT_C,
    quantile_limit: float = GRID_LIMIT,
) -> None:
    """Fit the station offsets and the residual regression on ``cases`` rows, and save both under ``path``."""
    error = col("observed_c") - col("raw_c")
    median_error = training_df.agg(
        gridded_quantile(error, 0.5, quantile_limit)
    ).first()[0]
    clipped_residual = clamp(error - median_error, -error_limit_c, error_limit_c)
    offsets = training_df.groupBy("station").agg(
        (F.sum(clipped_residual) / (count("*") + PRIOR_CASES)).alias("offset")
    )
    write_table(offsets, f"{path}/station_offsets")
    regression = LinearRegression(solver="normal", regParam=0.5)
    fit_and_save(
        regression,
        _prepare_features(training_df, path),
        f"{path}/regression",
        median_error + clipped_residual - _offset(),
    )


def predict(forecasts: DataFrame, path: str) -> DataFrame:
    """Add ``corrected_c``. Stations not seen in training get only the shared regression correction."""
    predictions = LinearRegressionModel.load(f"{path}/regression").transform(
        _prepare_features(forecasts, path)
    )
    return predictions.select(
        *forecasts.columns,
        (col("raw_c") + _offset() + col("prediction")).alias("corrected_c"),
    )


def scores(predictions: DataFrame) -> DataFrame:
    """Compute the bias and mean absolute error of the raw and corrected temperatures."""
    errors = {
        kind: col(f"{kind}_c") - col("observed_c") for kind in ("raw", "corrected")
    }
    return predictions.agg(
        count("*").alias("n_cases"),
        *(avg(error).alias(f"{kind}_bias") for kind, error in errors.items()),
        *(avg(F.abs(error)).alias(f"{kind}_mae") for kind, error in errors.items()),
    )


def _prepare_features(forecasts: DataFrame, path: str) -> DataFrame:
    offsets = forecasts.sparkSession.read.schema(
        "station string, offset double"
    ).parquet(f"{path}/station_offsets")
    solar_time_angle = radians(15 * hour("forecast_ts") + col("lon"))
    features = [
        "raw_c",
        log1p(F.abs("fhr")),
        sin(solar_time_angle),
        cos(solar_time_angle),
    ]
    return with_features(forecasts.join(offsets, "station", "left"), features)


def _offset() -> Column:
    return fill_null("offset", 0.0)
