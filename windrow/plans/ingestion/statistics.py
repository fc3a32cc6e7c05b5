"""Jobs that report ingestion volume, success rates and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import ingest_statistics
from windrow.sources.tables import INGEST_EVENTS


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attempts and success rates per source and overall."""
    return ingest_statistics.summary(INGEST_EVENTS.read(spark, data_dir))


def ingest_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative histograms of task time, download time, processing time and download size per source."""
    return ingest_statistics.compute_histograms(INGEST_EVENTS.read(spark, data_dir))


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts by source, status and error type, per hour and as running totals."""
    return ingest_statistics.compute_hourly_counters(
        INGEST_EVENTS.read(spark, data_dir)
    )


def ingest_stage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean download, processing and upload duration per source, in seconds."""
    return ingest_statistics.compute_stage_means(INGEST_EVENTS.read(spark, data_dir))


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of each source's successful attempts per day."""
    return ingest_statistics.compute_latency_quantiles(
        INGEST_EVENTS.read(spark, data_dir)
    )
