"""Totals, counters, histograms and quantiles computed from the log of ingestion attempts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    to_date,
    when,
)

from windrow.functions.columns import (
    aliased_columns,
    fill_null,
    make_struct,
    inline_structs,
)
from windrow.functions.numbers import ratio_or_zero
from windrow.functions.times import HOUR, floor_time
from windrow.operators.quantiles import approx_quantiles
from windrow.sources.tables import INGEST_EVENTS

STAGE_COLUMNS = ("download_seconds", "process_seconds", "upload_seconds")
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


class Histogram(NamedTuple):
    name: str
    column: str
    bounds: tuple[float, ...]


# Bucket upper bounds are in seconds or bytes.
HISTOGRAMS = (
    Histogram(
        "task_duration", "latency_seconds", (1, 5, 10, 30, 60, 120, 300, 600, 1800)
    ),
    Histogram(
        "download_duration", "download_seconds", (1, 5, 10, 30, 60, 120, 300, 600)
    ),
    Histogram(
        "processing_duration", "process_seconds", (1, 5, 10, 30, 60, 120, 300, 600)
    ),
    Histogram("download_size", "size_bytes", (1e6, 1e7, 1e8, 5e8, 1e9, 5e9, 1e10)),
)


def summary(events: DataFrame) -> DataFrame:
    """Compute totals, success rate and mean latency of successful attempts per source, plus a grand total row."""
    aggregations = {
        "attempts": count("*"),
        "successes": count_if("success"),
        "latency": F.sum(when(col("success"), col("latency_seconds"))),
    }
    source_totals = (
        INGEST_EVENTS.once(events, "source", "success", "latency_seconds")
        .groupBy("source")
        .agg(*aliased_columns(**aggregations))
    )
    # Unlike a rollup, a separate global aggregation returns a row even when there are no events.
    grand_total = source_totals.agg(
        *aliased_columns(
            scope="all",
            source="",
            **{name: fill_null(F.sum(name), 0) for name in aggregations},
        )
    )
    totals = source_totals.withColumn("scope", lit("source")).unionByName(grand_total)
    return totals.select(
        "scope",
        "source",
        *aliased_columns(
            total_ingestions=col("attempts"),
            total_successes=col("successes"),
            total_failures=col("attempts") - col("successes"),
            success_rate=ratio_or_zero("successes", "attempts"),
            avg_latency_seconds=ratio_or_zero("latency", "successes"),
        ),
    )


def compute_histograms(events: DataFrame) -> DataFrame:
    """Compute the cumulative buckets, count and sum of each non-empty histogram per source."""
    return (
        INGEST_EVENTS.once(
            events, "source", *(histogram.column for histogram in HISTOGRAMS)
        )
        .groupBy("source")
        .agg(
            *(
                _aggregate_histogram(histogram).alias(histogram.name)
                for histogram in HISTOGRAMS
            )
        )
        .select("source", inline_structs(histogram.name for histogram in HISTOGRAMS))
        .where("total_count > 0")
        .select("source", "histogram", inline("buckets"), "total_count", "total_sum")
    )


def compute_hourly_counters(events: DataFrame) -> DataFrame:
    """Count attempts by source, status, error type and hour, with a running total for each label set."""
    success = col("success")
    labels = {
        "source": col("source"),
        "status": when(success, "success").otherwise("failure"),
        "error_type": when(success, "").otherwise(fill_null("error_type", "Unknown")),
    }
    return (
        INGEST_EVENTS.once(
            events, *aliased_columns(**labels, hour_ts=floor_time("ts", HOUR))
        )
        .groupBy(*labels, "hour_ts")
        .agg(count("*").alias("n_events"))
        .withColumn(
            "counter_value",
            F.sum("n_events").over(Window.partitionBy(*labels).orderBy("hour_ts")),
        )
    )


def compute_stage_means(events: DataFrame) -> DataFrame:
    """Compute each stage's mean duration in seconds per source, over the attempts in which the stage ran."""
    return (
        INGEST_EVENTS.once(events, "source", *STAGE_COLUMNS)
        .groupBy("source")
        .agg(
            count("*").alias("n_events"),
            *(avg(stage).alias(stage) for stage in STAGE_COLUMNS),
        )
    )


def compute_latency_quantiles(events: DataFrame) -> DataFrame:
    """Compute the count, maximum latency and approximate latency quantiles of successes per source and date."""
    latency = col("latency_seconds")
    return (
        INGEST_EVENTS.once(
            events.where("success"), "source", to_date("ts").alias("run_date"), latency
        )
        .groupBy("source", "run_date")
        .agg(
            *aliased_columns(n_runs=count("*"), max_seconds=F.max(latency)),
            *approx_quantiles(latency, LATENCY_QUANTILES),
        )
    )


def _aggregate_histogram(histogram: Histogram) -> Column:
    value = col(histogram.column).cast("double")
    buckets = [
        make_struct(le=f"{bound:.0f}", bucket_count=count_if(value <= bound))
        for bound in histogram.bounds
    ]
    return make_struct(
        histogram=histogram.name,
        buckets=array(*buckets, make_struct(le="+Inf", bucket_count=count(value))),
        total_count=count(value),
        total_sum=F.sum(value),
    )
