"""Jobs that score forecasts against station observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import verification
from windrow.sources.tables import ENSEMBLE_FORECASTS, FORECAST_BLOCKS, STATION_OBS


def forecast_error_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' bias, mean absolute error and root mean square error by variable and lead time."""
    return verification.compute_error_scores(
        FORECAST_BLOCKS.read(spark, data_dir), STATION_OBS.read(spark, data_dir)
    )


def rain_skill_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds_mm: Sequence[int] = verification.RAIN_THRESHOLDS_MM,
) -> DataFrame:
    """Compute both models' probability of detection, false alarm ratio and critical success index for rain."""
    blocks_df = FORECAST_BLOCKS.read(spark, data_dir)
    observations_df = STATION_OBS.read(spark, data_dir)
    return verification.compute_rain_skill_scores(
        blocks_df, observations_df, thresholds_mm
    )


def ensemble_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble forecast's mean, spread, range and threshold exceedance probability."""
    return verification.summarize_ensembles(ENSEMBLE_FORECASTS.read(spark, data_dir))


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the continuous ranked probability score (CRPS) and Brier score of the ensembles."""
    return verification.compute_probabilistic_scores(
        _read_ensemble_cases(spark, data_dir)
    )


def ensemble_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate observed event frequency against the ensemble's forecast probability."""
    return verification.compute_reliability(_read_ensemble_cases(spark, data_dir))


def ensemble_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the ensemble mean's error by variable and lead time, for use as error bars."""
    return verification.compute_error_quantiles(_read_ensemble_cases(spark, data_dir))


def _read_ensemble_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification.ensemble_cases(
        ENSEMBLE_FORECASTS.read(spark, data_dir), STATION_OBS.read(spark, data_dir)
    )
