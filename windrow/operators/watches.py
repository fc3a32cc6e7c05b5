"""User-defined threshold alerts (watches) on station variables, such as wind above 50 knots at a given station."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    to_date,
    try_divide,
    when,
)

from windrow.config.feeds import VARIABLE_NAMES
from windrow.functions.columns import (
    aliased_columns,
    fill_null,
    make_struct,
    inline_structs,
)
from windrow.functions.cycles import valid_time
from windrow.functions.members import count_members_above, valid_members
from windrow.functions.numbers import is_finite
from windrow.functions.times import DAY, HOUR, MINUTE, floor_time, time_literal
from windrow.operators.reports import REPORT_KEY

DAY_SALT_BUCKETS = 32


def validate_watches(requests: DataFrame) -> DataFrame:
    """Return the watch requests with an ``error`` column, which is null for valid watches."""
    is_known_variable = fill_null(col("variable").isin(*VARIABLE_NAMES), False)
    error = when(~is_known_variable, "unknown_variable").when(
        ~fill_null(is_finite("threshold"), False), "invalid_threshold"
    )
    watches = requests.where(col("kind") == "watch")
    return watches.select(
        "request_id", "ts", "feeds", "variable", "threshold", error.alias("error")
    )


def explode_stations(watches: DataFrame) -> DataFrame:
    """Explode valid watches to one row per watch and distinct ``station``."""
    station = explode(array_distinct("feeds")).alias("station")
    return watches.where(isnull("error")).select(
        "request_id", "ts", station, "variable", "threshold"
    )


def filter_candidate_reports(
    reports: DataFrame, station_watches: DataFrame
) -> DataFrame:
    """Keep reports that exceed their station's minimum threshold for any variable, and null out the other values."""
    min_thresholds = station_watches.groupBy("station").agg(
        make_struct(
            **{
                name: F.min(when(col("variable") == name, col("threshold")))
                for name in VARIABLE_NAMES
            }
        )
    )
    exceedances = {
        name: when(col(name) > col(f"lowest.{name}"), col(name))
        for name in VARIABLE_NAMES
    }
    return (
        reports.join(min_thresholds.toDF("station", "lowest"), "station")
        .select("report_id", *REPORT_KEY, *aliased_columns(**exceedances))
        .dropna(how="all", subset=list(exceedances))
    )


def matches(reports: DataFrame, station_watches: DataFrame) -> DataFrame:
    """Return partial aggregates (``n_reports``, ``first_ts``, ``peak_value``) to merge per watch, station and ``obs_date``.

    The time range after a watch starts is split into the rest of its minute, the later minutes of its hour, the later
    hours of its day and all later days. Reports are pre-aggregated per time bucket and distinct value, which avoids
    a join explosion when a busy station has many watches. The day-level buckets are salted to spread each station
    across several tasks.
    """
    join_keys = ["station", "variable", "depth", "within"]
    n_salts = when(col("depth") == 0, DAY_SALT_BUCKETS).otherwise(1)
    report_aggregates = (
        reports.unpivot(
            list(REPORT_KEY), list(VARIABLE_NAMES), "variable", "peak_value"
        )
        .where(is_finite("peak_value"))
        .select("*", _explode_time_buckets(col("valid_ts")))
        .groupBy(*join_keys, "stretch", "peak_value")
        .agg(*aliased_columns(first_ts=F.min("valid_ts"), n_reports=count("*")))
        .withColumn("salt", pmod(F.hash("stretch", "peak_value"), n_salts))
    )
    exclusive_start = col("ts") - expr("INTERVAL 1 MICROSECOND")
    watch_buckets = station_watches.select(
        "*", _explode_time_buckets(exclusive_start)
    ).withColumnRenamed("stretch", "after")
    watch_buckets = watch_buckets.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    matched = report_aggregates.join(watch_buckets, [*join_keys, "salt"]).where(
        "stretch > after AND peak_value > threshold"
    )
    return matched.withColumn("obs_date", to_date("stretch"))


def compute_exceedance_probabilities(
    ensembles: DataFrame, station_watches: DataFrame
) -> DataFrame:
    """Compute the fraction of the latest ensemble's members above each watch's threshold, per valid time from its start.

    Zero probabilities are omitted. Watches are first joined to their station's daily peaks, and then to the forecasts
    of only those days whose peak exceeds the threshold.
    """
    series_keys = ["station", "variable"]
    valid_ensembles = ensembles.withColumn("members", valid_members("members")).where(
        size("members") > 0
    )
    forecasts = (
        valid_ensembles.join(
            station_watches.select(*series_keys).distinct(), series_keys, "left_semi"
        )
        .groupBy(*series_keys, valid_time().alias("valid_ts"))
        .agg(
            F.max("cycle_ts").alias("cycle_ts"),
            max_by("members", "cycle_ts").alias("members"),
        )
        .withColumn("day", to_date("valid_ts"))
    )
    daily_peaks = forecasts.groupBy(*series_keys, "day").agg(
        F.max(array_max("members")).alias("peak")
    )
    candidate_days = station_watches.join(daily_peaks, series_keys).where(
        "day >= to_date(ts) AND peak > threshold"
    )
    probability = try_divide(
        count_members_above("members", col("threshold")), size("members")
    )
    return (
        candidate_days.join(forecasts, [*series_keys, "day"])
        .where("valid_ts >= ts AND array_max(members) > threshold")
        .select(
            *("request_id", "station", "valid_ts", "variable", "cycle_ts"),
            *aliased_columns(
                n_members=size("members").cast("long"), probability=probability
            ),
        )
    )


def _explode_time_buckets(ts: Column) -> Column:
    """Explode a timestamp into day, hour, minute and exact-time buckets (``stretch``) with their parents (``within``)."""
    bucket_starts = [
        time_literal(datetime.min),
        *(floor_time(ts, width) for width in (DAY, HOUR, MINUTE)),
        ts,
    ]
    levels = enumerate(pairwise(bucket_starts))
    return inline_structs(
        make_struct(depth=depth, within=parent, stretch=bucket)
        for depth, (parent, bucket) in levels
    )
