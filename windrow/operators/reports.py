"""Deduplicate, reshape and aggregate ground-station reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from windrow.config.feeds import STATION_VARIABLES, VARIABLE_NAMES, long_name
from windrow.functions.columns import aliased_columns, make_struct, inline_structs
from windrow.functions.numbers import finite, nan_to_null
from windrow.functions.times import HOUR, time_bucket, bucket_to_timestamp
from windrow.functions.units import to_metric_units
from windrow.operators.runs import every_step

REPORT_KEY = ("station", "valid_ts")

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def get_latest_reports(observations: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the given columns of the report with the highest ``report_id`` for each station and time."""
    return observations.groupBy(*REPORT_KEY).agg(
        *(max_by(name, "report_id").alias(name) for name in columns)
    )


def get_latest_file_reports(lines: DataFrame, variables: Iterable[str]) -> DataFrame:
    """Return one row per station and time, taken from the most recently fetched file that contains it.

    If that file has several lines for the same key, the maximum of each variable is used.
    """
    variables = list(variables)
    per_file = lines.groupBy(*REPORT_KEY, "fetched_at", "file_id").agg(
        *(F.max(name).alias(name) for name in variables)
    )
    latest = per_file.groupBy(*REPORT_KEY).agg(
        F.max(struct("fetched_at", "file_id", *variables)).alias("report")
    )
    return latest.select(*REPORT_KEY, "report.*")


def to_metric(reports: DataFrame, variables: Iterable[str]) -> DataFrame:
    """Convert the variables from station units to metric units, replacing NaN with null."""
    return reports.withColumns(
        {name: nan_to_null(to_metric_units(name)) for name in variables}
    )


def to_long(reports: DataFrame) -> DataFrame:
    """Unpivot to one row per report and variable, with the variable's name, unit and metric equivalent."""
    return reports.select(
        *REPORT_KEY,
        inline_structs(
            make_struct(
                variable=variable.name,
                long_name=long_name(variable.name),
                value=nan_to_null(variable.name),
                unit=variable.unit,
                metric_value=nan_to_null(to_metric_units(variable.name)),
                metric_unit=variable.metric_unit,
            )
            for variable in STATION_VARIABLES
        ),
    )


def to_wide(
    long_df: DataFrame,
    value_col: str = "value",
    variables: Sequence[str] = VARIABLE_NAMES,
) -> DataFrame:
    """Pivot to one row per report with a column per variable. This is the inverse of ``to_long``."""
    return long_df.groupBy(*REPORT_KEY).agg(
        *(
            F.max(when(col("variable") == name, col(value_col))).alias(name)
            for name in variables
        )
    )


def build_hourly_series(reports: DataFrame) -> DataFrame:
    """Aggregate each station's reports by clock hour, including empty hours between its first and last report."""
    metrics = {
        "mean_temperature": avg(finite("temperature")),
        "mean_pressure": avg(finite("pressure")),
        "max_wind_speed": F.max(finite("wind_speed")),
        "max_precipitation": F.max(finite("precipitation")),
    }
    hourly = reports.groupBy(
        "station", time_bucket("valid_ts", HOUR).alias("reported_hour")
    ).agg(*aliased_columns(n_reports=count("*"), **metrics))
    next_hour = lead("reported_hour").over(
        Window.partitionBy("station").orderBy("reported_hour")
    )
    all_hours = every_step(
        hourly, "reported_hour", coalesce(next_hour - 1, "reported_hour"), "hour"
    )
    has_reports = col("hour") == col("reported_hour")
    return all_hours.select(
        "station",
        bucket_to_timestamp("hour", HOUR).alias("hour_ts"),
        when(has_reports, col("n_reports")).otherwise(0).alias("n_reports"),
        *(when(has_reports, col(name)).alias(name) for name in metrics),
    )


def build_daily_summary(reports: DataFrame) -> DataFrame:
    """Return each station's daily high, low and percentage of wet reports, plus its rolling 7-day high and low."""
    temperature = finite("temperature")
    precipitation = finite("precipitation")
    daily = reports.groupBy("station", to_date("valid_ts").alias("obs_date")).agg(
        *aliased_columns(
            n_reports=count("*"),
            high=F.max(temperature),
            low=F.min(temperature),
            wet_percent=try_divide(
                100.0 * count_if(precipitation > 0), count(precipitation)
            ),
        )
    )
    window_7d = (
        Window.partitionBy("station").orderBy(unix_date("obs_date")).rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "high_7d": F.max("high").over(window_7d),
            "low_7d": F.min("low").over(window_7d),
        }
    )


def estimate_station_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct station counts per hour and over the trailing 24 hours by merging HyperLogLog sketches."""
    hourly = observations.groupBy(time_bucket("valid_ts", HOUR).alias("hour")).agg(
        *aliased_columns(
            first_ts=F.min("valid_ts"),
            last_ts=F.max("valid_ts"),
            stations=hll_sketch_agg(xxhash64("station"), _SKETCH_BITS),
        )
    )
    exploded = hourly.withColumn("age", explode(sequence(lit(0), lit(23))))
    is_current_hour = col("age") == 0
    counts = exploded.groupBy(
        bucket_to_timestamp(col("hour") + col("age"), HOUR).alias("hour_ts")
    ).agg(
        *aliased_columns(
            first_ts=F.max(when(is_current_hour, col("first_ts"))),
            last_ts=F.max(when(is_current_hour, col("last_ts"))),
            n_stations=F.max(when(is_current_hour, hll_sketch_estimate("stations"))),
            n_stations_24h=hll_sketch_estimate(hll_union_agg("stations")),
        )
    )
    return counts.where(col("first_ts").isNotNull())
