"""Streaming log volume metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from windrow.functions.columns import aliased_columns
from windrow.functions.log_text import mentions
from windrow.functions.times import MINUTE, floor_time
from windrow.operators.logs import PROBLEM_KEYWORDS, stream_labels
from windrow.sources.tables import LOG_LINES
from windrow.streaming.inbox import BATCH_BYTES
from windrow.streaming.jobs import IncrementalAggregationJob
from windrow.workspace import resolve_output_root


def stream_log_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count log lines and error lines per service and minute. Late lines count toward their event-time minute."""
    root = resolve_output_root(spark, output_dir, "stream_log_volume")
    return LogVolume(spark, root).replay(data_dir, batch_bytes)


class LogVolume(IncrementalAggregationJob):
    """Maintains line and error counts per project, service and minute in the ``windows`` table."""

    source = LOG_LINES
    identity = LOG_LINES.identity
    record_ts = "window_start"
    table_name = "windows"
    schema = "project string, service string, window_start timestamp_ntz, n_lines bigint, n_errors bigint"
    keys = ("project", "service", "window_start")
    key_ts = "window_start"
    merge = {"n_lines": F.sum, "n_errors": F.sum}

    def prepare(self, stream: DataFrame) -> DataFrame:
        derived_columns = aliased_columns(
            window_start=floor_time("ts", MINUTE), is_error=mentions(PROBLEM_KEYWORDS)
        )
        return stream.select(
            "line_id", *stream_labels("project", "service"), *derived_columns
        )

    def contributions(self, records: DataFrame) -> DataFrame:
        return records.select(
            *self.keys,
            *aliased_columns(n_lines=1, n_errors=col("is_error").cast("long")),
        )
