"""Build calibrated 80% prediction intervals from temperature ensembles, which are biased and underdispersed.

A regression predicts the error scale from the ensemble spread. The bounds are the ensemble mean plus the median error,
plus that scale times the 10% and 90% quantiles of past standardised errors, so normality is not assumed.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    greatest,
    isnull,
    least,
    lit,
    rint,
    size,
    sort_array,
    when,
)

from windrow.functions.columns import aliased_columns, fill_null
from windrow.models.training import fit_and_save, with_features
from windrow.operators import verification
from windrow.operators.quantiles import GRID_LIMIT, gridded_quantile
from windrow.sources import files

QUANTILES = {"q10": 0.1, "q90": 0.9}
# Cap on training errors and floor on the predicted error scale, as multiples of the interquartile range (IQR).
LARGEST_ERROR = 4.0
SMALLEST_SIZE = 0.1
# Approximate resolution of station reports, in °F.
_RESOLUTION = 0.1


def cases(ensembles: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the mean, spread, raw quantiles and ``observed`` value for each verified temperature ensemble."""
    sorted_members = sort_array("members")
    last_idx = size("members") - 1
    raw_quantiles = {
        f"raw_{name}": get(sorted_members, rint(last_idx * q).cast("int"))
        for name, q in QUANTILES.items()
    }
    return verification.with_spread(
        verification.ensemble_cases(ensembles, observations, ["temperature"])
    ).select(
        "station",
        "cycle_ts",
        "fhr",
        "forecast_ts",
        "mean_value",
        "spread",
        "observed",
        *aliased_columns(**raw_quantiles),
    )


def train(
    training_df: DataFrame,
    path: str,
    largest_error: float = LARGEST_ERROR,
    smallest_size: float = SMALLEST_SIZE,
    quantile_limit: float = GRID_LIMIT,
) -> None:
    """Fit the error-scale regression and the calibration quantiles on ``cases`` rows, and save both under ``path``."""
    error = col("observed") - col("mean_value")
    q25, bias, q75 = training_df.agg(
        *(gridded_quantile(error, q, quantile_limit) for q in (0.25, 0.5, 0.75))
    ).first()
    usual_range = max(q75 - q25, _RESOLUTION)
    clipped_abs_error = least(F.abs(error - bias), lit(largest_error * usual_range))
    features_df = _prepare_features(training_df)
    model = fit_and_save(
        LinearRegression(solver="normal", regParam=0.05),
        features_df,
        f"{path}/error_size",
        clipped_abs_error,
    )

    standardised_error = (error - bias) / _expected_error_scale(
        usual_range, smallest_size
    )
    quantiles = {
        name: gridded_quantile(standardised_error, q, quantile_limit)
        for name, q in QUANTILES.items()
    }
    quantiles_df = model.transform(features_df).agg(*aliased_columns(**quantiles))
    calibration = {
        "bias": bias,
        "usual_range": usual_range,
        "smallest_size": smallest_size,
    } | quantiles_df.first().asDict()
    files.write_record(
        training_df.sparkSession, f"{path}/calibration.json", calibration
    )


def predict(forecasts: DataFrame, path: str) -> DataFrame:
    """Add the calibrated interval bounds ``q10`` and ``q90``."""
    calibration = files.read_record(forecasts.sparkSession, f"{path}/calibration.json")
    centre = col("mean_value") + calibration["bias"]
    error_scale = _expected_error_scale(
        calibration["usual_range"], calibration["smallest_size"]
    )
    predictions = LinearRegressionModel.load(f"{path}/error_size").transform(
        _prepare_features(forecasts)
    )
    bounds = {name: centre + error_scale * calibration[name] for name in QUANTILES}
    return predictions.select(*forecasts.columns, *aliased_columns(**bounds))


def scores(predictions: DataFrame) -> DataFrame:
    """Compute the coverage and mean width of the raw ensemble intervals and the calibrated intervals."""
    intervals = {
        "raw": (col("raw_q10"), col("raw_q90")),
        "calibrated": (col("q10"), col("q90")),
    }
    metrics = {}
    for kind, (low, high) in intervals.items():
        metrics[f"{kind}_coverage"] = avg(
            col("observed").between(low, high).cast("double")
        )
        metrics[f"{kind}_width"] = avg(high - low)
    return predictions.agg(*aliased_columns(n_cases=count("*"), **metrics))


def _prepare_features(forecasts: DataFrame) -> DataFrame:
    return with_features(forecasts, [fill_null("spread", 0.0)])


def _expected_error_scale(usual_range: float, smallest_size: float) -> Column:
    """Return the predicted error scale. Single-member ensembles have no spread and fall back to half the IQR."""
    predicted_scale = greatest("prediction", lit(smallest_size * usual_range))
    return when(isnull("spread"), usual_range / 2).otherwise(predicted_scale)
