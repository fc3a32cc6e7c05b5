"""Time series for the operations dashboards, evaluated every 30 seconds over a trailing five-minute window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    expr,
    left,
    length,
    try_divide,
    when,
)

from windrow.config.settings import Selector, Signal
from windrow.functions.columns import any_of, lookup, aliased_columns
from windrow.functions.labels import is_counter, matches_selector, label
from windrow.functions.times import MINUTE
from windrow.operators import metrics, signals
from windrow.operators.metrics import (
    LOOKBACK_MINUTES,
    SERIES_KEY,
    LABEL_SET_KEY,
    TARGET_KEY,
    select_with_tick_timestamp,
    explode_over_window,
)
from windrow.sources.tables import METRIC_SAMPLES

# Maps each breakdown panel to its counter selector and group-by labels.
BREAKDOWNS = {
    "downloads": (Selector("weather_download_total"), ["source"]),
    "failing_tasks": (
        Selector("weather_task_total", {"status": "failure"}),
        ["task_name"],
    ),
    "errors": (Selector("weather_errors_total"), ["component", "error_type"]),
}

# Each resource has two gauges: free or used bytes, and total bytes.
RESOURCE_SIGNALS = (
    Signal(
        "memory",
        "percent_not_free",
        Selector("node_memory_MemAvailable_bytes"),
        Selector("node_memory_MemTotal_bytes"),
    ),
    Signal(
        "disk",
        "percent_not_free",
        Selector("node_filesystem_avail_bytes"),
        Selector("node_filesystem_size_bytes"),
    ),
    Signal(
        "redis",
        "percent_used",
        Selector("redis_memory_used_bytes"),
        Selector("redis_memory_max_bytes"),
    ),
)

IDLE_SECONDS = Selector("node_cpu_seconds_total", {"mode": "idle"})
NETWORK_BYTES = Signal(
    "network",
    "joint_increase",
    Selector("node_network_receive_bytes_total"),
    Selector("node_network_transmit_bytes_total"),
)

# Minimum task success percentages for the overview's green and yellow bands.
GREEN_THRESHOLD = 95
YELLOW_THRESHOLD = 90


def metric_latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of every gauge and whether it is stale."""
    return metrics.get_latest_gauges(METRIC_SAMPLES.read(spark, data_dir))


def counter_rates(
    spark: SparkSession, data_dir: str, *, window_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Compute the trailing rate of every counter at each tick, accounting for counter resets."""
    rates = metrics.compute_increases(
        _read_samples(spark, data_dir, is_counter()), window_minutes
    )
    return select_with_tick_timestamp(rates, SERIES_KEY, "increase", "rate", "n_resets")


def rate_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum counter rates across instances: downloads by source, failed tasks by name, errors by component and type."""
    panel_by_metric, group_by_metric = {}, {}
    for panel, (selector, labels) in BREAKDOWNS.items():
        panel_by_metric[selector.metric] = panel
        group_by_metric[selector.metric] = concat_ws("/", *map(label, labels))
    samples = _read_samples(
        spark,
        data_dir,
        any_of(matches_selector(selector) for selector, _ in BREAKDOWNS.values()),
    )
    group_rates = (
        metrics.compute_increases(samples)
        .groupBy(
            *aliased_columns(
                panel=lookup("metric", panel_by_metric),
                group_name=lookup("metric", group_by_metric),
            ),
            "tick",
        )
        .agg(
            *aliased_columns(
                n_series=count("*"),
                sum_rate=F.sum("increase") / (LOOKBACK_MINUTES * MINUTE),
            )
        )
    )
    avg_rate = (col("sum_rate") / col("n_series")).alias("avg_rate")
    return select_with_tick_timestamp(
        group_rates, ["panel", "group_name"], "n_series", "sum_rate", avg_rate
    )


def task_success_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute successful tasks per minute, the success percentage and its colour band."""
    deltas = metrics.compute_counter_deltas(
        _read_samples(spark, data_dir, col("metric") == "weather_task_total")
    )
    success_delta = when(label("status") == "success", col("gain")).otherwise(0.0)
    tick_totals = deltas.groupBy("tick").agg(
        *aliased_columns(tasks=F.sum("gain"), successes=F.sum(success_delta))
    )
    window_totals = (
        explode_over_window(tick_totals)
        .groupBy("tick")
        .agg(*aliased_columns(tasks=F.sum("tasks"), successes=F.sum("successes")))
    )
    percent = expr("try_divide(100 * successes, tasks)")
    band = (
        when(percent >= GREEN_THRESHOLD, "green")
        .when(percent >= YELLOW_THRESHOLD, "yellow")
        .when(percent < YELLOW_THRESHOLD, "red")
    )
    output_cols = aliased_columns(
        tasks_per_minute=col("successes") / LOOKBACK_MINUTES,
        success_percent=percent,
        band=band,
    )
    return select_with_tick_timestamp(window_totals, [], *output_cols)


def histogram_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the trailing mean duration or size of every histogram from its sum and count."""
    is_sum = col("metric").endswith("_sum")
    is_count = col("metric").endswith("_count")
    histogram_name = left(
        "metric", length("metric") - when(is_sum, len("_sum")).otherwise(len("_count"))
    )
    deltas = metrics.compute_counter_deltas(
        _read_samples(spark, data_dir, is_sum | is_count)
    )
    window_totals = metrics.aggregate_trailing_window(
        deltas.withColumns({"histogram": histogram_name, "is_sum": is_sum}),
        ["histogram", *LABEL_SET_KEY],
        total="sum(IF(is_sum, gain, NULL))",
        observations="sum(IF(is_sum, NULL, gain))",
    ).dropna()
    mean = try_divide("total", "observations").alias("mean_value")
    return select_with_tick_timestamp(
        window_totals, ["histogram", *LABEL_SET_KEY], "observations", mean
    )


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU utilisation per host, averaged across cores and for the busiest core."""
    aggregates = {
        "n_cores": count("*"),
        "cpu_percent": metrics.busy_percent(avg("rate")),
        "busiest_core_percent": metrics.busy_percent(F.min("rate")),
    }
    idle_rates = metrics.compute_instant_rates(
        _read_samples(spark, data_dir, matches_selector(IDLE_SECONDS))
    )
    return select_with_tick_timestamp(
        idle_rates.groupBy(*TARGET_KEY, "tick").agg(*aliased_columns(**aggregates)),
        TARGET_KEY,
        *aggregates,
    )


def resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute used and total bytes for memory, each disk and the Redis task broker."""
    free_or_used = col("first")
    total = col("second")
    used_by_kind = {
        "percent_used": free_or_used,
        "percent_not_free": total - free_or_used,
    }
    used = lookup(
        "signal",
        {resource.name: used_by_kind[resource.kind] for resource in RESOURCE_SIGNALS},
    )
    operands = signals.gauge_operands(
        METRIC_SAMPLES.read(spark, data_dir), RESOURCE_SIGNALS
    ).dropna(subset=["first", "second"])
    output_cols = aliased_columns(
        used_bytes=used, total_bytes=total, used_percent=try_divide(100 * used, total)
    )
    return select_with_tick_timestamp(
        operands.withColumn("resource", col("signal")),
        ["resource", *LABEL_SET_KEY],
        *output_cols,
    )


def network_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes received and transmitted per second for each network device."""
    window_seconds = LOOKBACK_MINUTES * MINUTE
    operands = signals.counter_operands(
        METRIC_SAMPLES.read(spark, data_dir), [NETWORK_BYTES]
    )
    rate_cols = aliased_columns(
        receive_rate=col("first") / window_seconds,
        transmit_rate=col("second") / window_seconds,
    )
    return select_with_tick_timestamp(operands, LABEL_SET_KEY, *rate_cols)


def files_processed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files processed across all workers in the trailing minute, by source and format."""
    deltas = metrics.compute_counter_deltas(
        _read_samples(spark, data_dir, col("metric") == "weather_files_processed_total")
    )
    group_keys = ["source", "format"]
    tick_totals = deltas.groupBy(
        *(label(name).alias(name) for name in group_keys), "tick"
    ).agg(F.sum("gain").alias("gain"))
    window_totals = (
        explode_over_window(tick_totals, metrics.TICKS_PER_MINUTE)
        .groupBy(*group_keys, "tick")
        .agg(F.sum("gain").alias("gain"))
    )
    return select_with_tick_timestamp(
        window_totals, group_keys, col("gain").alias("files_per_minute")
    )


def _read_samples(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return METRIC_SAMPLES.read(spark, data_dir).where(condition)
