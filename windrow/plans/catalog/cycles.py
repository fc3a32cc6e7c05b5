"""Completeness and timeliness checks for forecast cycles on the mirrors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import catalog, ingest_requests
from windrow.sources.tables import FILE_LISTING, SERVICE_REQUESTS


def forecast_missing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """List the expected forecast files missing from each mirror, including those of entirely missing cycles.

    Pass ``hours``, such as ``{"hrrr": [0, 6, 12, 18]}``, for mirrors that keep only some of a model's forecast hours.
    """
    return catalog.find_missing_forecast_files(
        FILE_LISTING.read(spark, data_dir), hours
    )


def cycle_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cycle for each model request, whether any of its files have arrived, and when the next is due."""
    return ingest_requests.get_cycle_availability(
        SERVICE_REQUESTS.read(spark, data_dir), FILE_LISTING.read(spark, data_dir)
    )


def cycle_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival delay of each cycle's files relative to the model's publication time."""
    return catalog.compute_delivery_delays(FILE_LISTING.read(spark, data_dir))
