"""Jobs that search logs and parse fields from log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_sum

from windrow.config import settings
from windrow.config.settings import Selector
from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.labels import matches_selector, label
from windrow.functions.times import HOUR, MINUTE, floor_time
from windrow.operators import logs, metrics
from windrow.sources.tables import LOG_LINES, METRIC_SAMPLES

TASK_FAILURES = Selector("weather_task_total", {"status": "failure"})

# Captures the method, path (without query string), status and optional bytes sent from an access log line.
ACCESS_PATTERN = r'"([A-Z]+) ([^ "?]+)[^ "]* HTTP/[0-9.]+" ([0-9]{3})\b(?: ([0-9]+)\b)?'


def log_saved_searches(
    spark: SparkSession, data_dir: str, *, searches_file: str | None = None
) -> DataFrame:
    """Run the saved searches from ``log_searches.toml`` in a single pass over the logs."""
    return logs.search(
        LOG_LINES.read(spark, data_dir), settings.log_searches(searches_file)
    )


def log_json_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the workers' JSON error and warning logs per hour and logger, including the latest message."""
    return logs.summarise_json_problems(LOG_LINES.read(spark, data_dir))


def log_logfmt_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logfmt (key=value) lines into fields for filtering and grouping."""
    return logs.parse_logfmt_fields(LOG_LINES.read(spark, data_dir))


def log_http_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web service requests per hour and HTTP status, and flag the failures."""
    return logs.count_http_statuses(LOG_LINES.read(spark, data_dir))


def log_endpoint_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, failures and bytes sent per endpoint and hour from access logs."""
    requests = logs.extract_regex_fields(
        LOG_LINES.read(spark, data_dir),
        ACCESS_PATTERN,
        ["method", "path", "status", "bytes"],
    )
    return (
        LOG_LINES.once(
            requests,
            floor_time("ts", HOUR).alias("hour_ts"),
            "method",
            "path",
            "status",
            "bytes",
        )
        .groupBy("method", "path", "hour_ts")
        .agg(
            *aliased_columns(
                n_requests=count("*"),
                n_failures=count_if(col("status").cast("int").between(400, 599)),
                bytes_sent=try_sum(fill_null(col("bytes").try_cast("long"), 0)),
            )
        )
    )


def failure_log_context(
    spark: SparkSession, data_dir: str, *, window_minutes: int = 5
) -> DataFrame:
    """Join task failure metrics to the worker error logs in the same time window (five minutes by default)."""
    window_seconds = window_minutes * MINUTE
    samples = METRIC_SAMPLES.read(spark, data_dir).where(
        matches_selector(TASK_FAILURES) & (label("task_name") != "")
    )
    failures = (
        metrics.compute_counter_deltas(samples)
        .groupBy(
            *aliased_columns(
                task_name=label("task_name"),
                window_start=floor_time("ts", window_seconds),
            )
        )
        .agg(F.sum("gain").alias("failures"))
        .where("failures > 0")
    )
    return logs.add_failure_context(
        failures, LOG_LINES.read(spark, data_dir), window_seconds
    )
