"""Incremental store of quality-checked, gap-filled station series that reprocesses only the days around new data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    to_date,
    when,
)

from windrow.config.feeds import VARIABLE_NAMES
from windrow.config.settings import Limits
from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.numbers import is_finite
from windrow.operators import quality, reports
from windrow.operators.reports import REPORT_KEY
from windrow.sources import files
from windrow.sources.stores import (
    merge_into,
    read_groups,
    read_with_schema_of,
    rebalance,
    replace_groups,
    store,
    write_table,
)
from windrow.workspace import materialize

_STATION_DAY_KEY = ["station", "date"]
_COUNT_COLUMNS = ("n_reports", "n_flagged", "n_filled")
_DAYS_SCHEMA = (
    "station string, date date, variable string, n_reports bigint, n_flagged bigint, n_filled bigint, "
    "has_value boolean, has_finite boolean"
)


class CheckedSeries:
    """Maintains the ``reports`` (raw), ``series`` (quality-checked) and ``days`` (station-day summary) tables.

    A new report can change flags and filled values up to the nearest finite value of each variable on either side. The
    daily summaries locate those values regardless of gap length, so only the days in that range are rechecked.
    """

    def __init__(self, spark: SparkSession, root: str, limits: Mapping[str, Limits]):
        self.spark = spark
        self.root = root
        self.limits = limits
        self.variables = [name for name in limits if name in VARIABLE_NAMES]

    def add(self, lines: DataFrame) -> None:
        """Upsert accepted lines and recheck the affected days, or all days if the limits changed since the last run."""
        marker_path = f"{self.root}/_limits.json"
        settings = {"limits": repr(dict(self.limits))}
        limits_unchanged = (
            files.exists(self.spark, marker_path)
            and files.read_record(self.spark, marker_path) == settings
        )
        updates_df = materialize(_get_latest_reports(lines))
        merge_into(
            f"{self.root}/reports",
            updates_df,
            ["date"],
            _get_latest_reports,
            sort_by=REPORT_KEY,
        )
        if limits_unchanged:
            self._check_around(updates_df)
            return
        files.write_record(self.spark, marker_path, {})
        series_df = store(
            self._checked(read_with_schema_of(updates_df, f"{self.root}/reports")),
            f"{self.root}/series",
            ["date"],
            REPORT_KEY,
        )
        write_table(
            _summarize_days(series_df), f"{self.root}/days", ["date"], ["station"]
        )
        files.write_record(self.spark, marker_path, settings)

    def totals(self) -> DataFrame:
        """Return the counts of reported, flagged and filled values per station and variable."""
        return (
            self._days()
            .groupBy("station", "variable")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )

    def _check_around(self, updates_df: DataFrame) -> None:
        required_days_df = materialize(self._days_around(updates_df))
        context_df = read_groups(
            updates_df,
            f"{self.root}/reports",
            ["date"],
            required_days_df.select(*_STATION_DAY_KEY),
        )
        affected_days_df = required_days_df.where("is_affected").select(
            *_STATION_DAY_KEY
        )
        checked_df = self._checked(context_df).join(
            affected_days_df, _STATION_DAY_KEY, "left_semi"
        )
        series_df = materialize(rebalance(checked_df, ["date"], REPORT_KEY))
        replace_groups(
            series_df, f"{self.root}/series", ["date"], affected_days_df, REPORT_KEY
        )
        replace_groups(
            _summarize_days(series_df),
            f"{self.root}/days",
            ["date"],
            affected_days_df,
            ["station"],
        )

    def _days_around(self, updates_df: DataFrame) -> DataFrame:
        """Return the station days the updates can change (``is_affected``), plus the days needed to recompute them."""
        values_df = updates_df.unpivot(
            _STATION_DAY_KEY, list(VARIABLE_NAMES), "variable", "value"
        )
        updated_days_df = values_df.groupBy(*_STATION_DAY_KEY, "variable").agg(
            (count("value") > 0).alias("has_value")
        )
        updated_days_df = updated_days_df.where(
            col("variable").isin(self.variables)
        ).withColumn("touched", col("date"))
        station_window = Window.partitionBy("station")
        date = col("date")
        start = col("first")
        end = col("last")
        series_window = Window.partitionBy("station", "variable")

        def agg_date_if(agg_func, condition: Column) -> Column:
            return agg_func(when(condition, date)).over(series_window)

        def expand_date_range(df: DataFrame) -> DataFrame:
            has_finite = col("has_finite")
            has_value = col("has_value")
            lower_bound = coalesce(
                agg_date_if(F.max, has_finite & (date < start)),
                agg_date_if(F.min, has_value),
            )
            upper_bound = coalesce(
                agg_date_if(F.min, has_finite & (date > end)),
                F.max(date).over(series_window),
            )
            bounds_df = df.withColumns(
                {
                    "back": lower_bound,
                    "ahead": when(F.max(has_value).over(series_window), upper_bound),
                }
            )
            range_cols = {
                "first": least(start, F.min("back").over(station_window)),
                "last": greatest(end, F.max("ahead").over(station_window)),
            }
            return bounds_df.withColumns(range_cols)

        existing_days_df = self._days().join(
            updated_days_df.select("station"), "station", "left_semi"
        )
        days_df = existing_days_df.unionByName(
            updated_days_df, allowMissingColumns=True
        ).repartition("station")
        range_df = days_df.withColumns(
            {
                "first": F.min("touched").over(station_window),
                "last": F.max("touched").over(station_window),
            }
        )
        affected_df = expand_date_range(range_df).withColumn(
            "is_affected", date.between(start, end)
        )
        return (
            expand_date_range(affected_df)
            .where(date.between(start, end))
            .select(*_STATION_DAY_KEY, "is_affected")
            .distinct()
        )

    def _checked(self, reports_df: DataFrame) -> DataFrame:
        metric_df = reports.to_metric(
            reports_df.select(*REPORT_KEY, *self.variables), self.variables
        )
        return quality.check_and_fill(
            metric_df, self.limits, mark_gaps=True
        ).withColumn("date", to_date("valid_ts"))

    def _days(self) -> DataFrame:
        return self.spark.read.schema(_DAYS_SCHEMA).parquet(f"{self.root}/days")


def _get_latest_reports(lines: DataFrame) -> DataFrame:
    return reports.get_latest_file_reports(lines, VARIABLE_NAMES).withColumn(
        "date", to_date("valid_ts")
    )


def _summarize_days(series_df: DataFrame) -> DataFrame:
    by_day = quality.unpivot_variables(series_df.drop("date")).groupBy(
        "station", to_date("valid_ts").alias("date"), "variable"
    )
    presence_aggs = aliased_columns(
        has_value=count("value") > 0,
        has_finite=fill_null(bool_or(is_finite("value")), False),
    )
    return by_day.agg(*quality.flag_count_aggregates(filled="is_gap"), *presence_aggs)
