"""Calibrate rain probability by logistic regression on the fraction of wet members and the ensemble mean amount."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import cbrt, col, count, size, sqrt

from windrow.functions.columns import aliased_columns
from windrow.functions.members import count_members_above
from windrow.models.training import brier_score, classify, fit_and_save, with_features
from windrow.operators import verification


def build_examples(ensembles: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the wet-member fraction, mean amount and ``rained`` label for each verified precipitation ensemble."""
    derived_cols = aliased_columns(
        raw_probability=count_members_above("members", 0.0) / size("members"),
        rained=col("observed") > 0,
    )
    return verification.ensemble_cases(
        ensembles, observations, ["precipitation"]
    ).select("station", "cycle_ts", "fhr", "forecast_ts", "mean_value", *derived_cols)


def train(training_df: DataFrame, path: str) -> None:
    """Train on ``build_examples`` rows and save the model to ``path``."""
    fit_and_save(
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-5),
        _prepare_features(training_df),
        path,
        "rained",
    )


def predict(forecasts: DataFrame, path: str) -> DataFrame:
    """Add the calibrated ``probability`` of rain."""
    return classify(
        LogisticRegressionModel.load(path), _prepare_features(forecasts), "probability"
    )


def scores(predictions: DataFrame) -> DataFrame:
    """Compute Brier scores for the raw and calibrated probabilities."""
    return predictions.agg(
        *aliased_columns(
            n_cases=count("*"),
            raw_brier=brier_score("raw_probability", "rained"),
            calibrated_brier=brier_score("probability", "rained"),
        )
    )


def _prepare_features(forecasts: DataFrame) -> DataFrame:
    return with_features(
        forecasts, ["raw_probability", sqrt("raw_probability"), cbrt("mean_value")]
    )
