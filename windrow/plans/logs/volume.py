"""Jobs that report log volume by level and service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import logs
from windrow.sources.tables import LOG_LINES


def log_level_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per minute and log level."""
    return logs.count_lines_by_level(LOG_LINES.read(spark, data_dir))


def log_service_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's lines per second over a trailing five-minute window, in total and per container."""
    return logs.compute_service_rates(LOG_LINES.read(spark, data_dir))


def log_top_services(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank the top services by log volume per deployment and hour (ten by default)."""
    return logs.get_top_services(LOG_LINES.read(spark, data_dir), count)


def log_error_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    lines_per_second: float = 10,
    hold_minutes: int = 5,
) -> DataFrame:
    """Evaluate every minute whether a deployment's error log rate has stayed above the threshold for the hold time."""
    return logs.evaluate_error_alerts(
        LOG_LINES.read(spark, data_dir), lines_per_second, hold_minutes
    )
