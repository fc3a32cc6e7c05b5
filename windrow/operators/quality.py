"""Quality control for station time series: step check, minimum check, gap filling and outlier detection.

The operators expect one row per ``station`` and ``valid_ts`` with a column per variable, in the same units as the
limits. All variables are checked in one pass; variables with limits but no column are skipped. Reports are
partitioned by station and day, unless ``deduplicate_and_partition`` has already chunked them differently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from windrow.config.settings import Limits
from windrow.functions.columns import (
    lookup,
    aliased_columns,
    fill_null,
    make_struct,
    inline_structs,
)
from windrow.functions.numbers import finite, is_finite, nan_to_null
from windrow.functions.times import DAY, HOUR, time_bucket, seconds_between
from windrow.operators.quantiles import compute_exact_quantiles, count_values
from windrow.operators.reports import REPORT_KEY
from windrow.operators.series import (
    CHUNK_COLUMN,
    LastNonNull,
    WindowMeasure,
    NextNonNull,
    Lag,
    RowsSince,
    RowsUntil,
    ChunkedSeries,
)
from windrow.workspace import broadcast_if_small, materialize, estimate_num_tasks

# A station gets the alert level when its daily pass rate, in percent, is below the threshold.
CRITICAL_PASS_RATE = 50
WARNING_PASS_RATE = 80

# Scale factor and outlier threshold for the Iglewicz-Hoaglin modified z-score.
ROBUST_SCORE_SCALE = 0.6745
ROBUST_SCORE_LIMIT = 3.5


def deduplicate_and_partition(
    observations: DataFrame, variables: Sequence[str], chunk_seconds: int = DAY
) -> DataFrame:
    """Keep the values of the highest ``report_id`` per station and time, partitioned by station and chunk.

    The checks reuse this partitioning and sort every value several times within a task, so the partition count
    scales with the number of values.
    """
    chunked_df = observations.withColumn(
        CHUNK_COLUMN, fill_null(time_bucket("valid_ts", chunk_seconds), 0)
    )
    partitioned_df = chunked_df.repartition(
        estimate_num_tasks(observations, len(variables)), "station", CHUNK_COLUMN
    )
    return partitioned_df.groupBy(*REPORT_KEY, CHUNK_COLUMN).agg(
        *(max_by(name, "report_id").alias(name) for name in variables)
    )


def flag_reports(
    reports: DataFrame, limits: Mapping[str, Limits], **measures: WindowMeasure
) -> DataFrame:
    """Add ``<variable>_change``, ``<variable>_step_flag``, ``<variable>_min_flag`` and any extra window measures.

    The change is the absolute difference from the previous report, regardless of the time between them, so both
    a spike and the return from it are flagged. It is null if either value is missing or both are the same infinity.
    """
    reports, limits = _select_applicable_limits(reports, limits)
    cleaned_df = reports.withColumns(
        {name: nan_to_null(col(name).cast("double")) for name in limits}
    )
    series = ChunkedSeries(
        ["station"],
        ["valid_ts"],
        None if CHUNK_COLUMN in reports.columns else time_bucket("valid_ts", DAY),
    )
    scanned_df = series.scan(
        cleaned_df, **{f"{name}_previous": Lag(name) for name in limits}, **measures
    )
    check_cols = {}
    for name, limit in limits.items():
        change = nan_to_null(F.abs(col(name) - col(f"{name}_previous")))
        check_cols[f"{name}_change"] = change
        check_cols[f"{name}_step_flag"] = fill_null(change > limit.max_change, False)
        check_cols[f"{name}_min_flag"] = fill_null(col(name) < limit.minimum, False)
    return scanned_df.withColumns(check_cols)


def check_and_fill(
    reports: DataFrame, limits: Mapping[str, Limits], mark_gaps: bool = False
) -> DataFrame:
    """Run the checks and fill gaps, returning each variable as a struct.

    The struct fields are ``value``, ``step_flag``, ``min_flag``, ``filled_value`` and ``was_filled``. Flagged values
    are kept. Missing values are interpolated by row position between the nearest finite values; trailing gaps are
    forward-filled and leading gaps stay null. ``mark_gaps`` adds ``is_gap``, which is true for a missing value that
    follows any non-null value, finite or not.
    """
    reports, limits = _select_applicable_limits(reports, limits)
    measures = {}
    for name in limits:
        value, is_valid = finite(name), is_finite(name)
        measures[f"{name}_before"], measures[f"{name}_after"] = LastNonNull(
            value
        ), NextNonNull(value)
        measures[f"{name}_back"], measures[f"{name}_ahead"] = RowsSince(
            is_valid
        ), RowsUntil(is_valid)
        if mark_gaps:
            measures[f"{name}_any_before"] = LastNonNull(name)
    result_cols = {}
    for name in limits:
        interpolated = _interpolate(name, col(f"{name}_back"), col(f"{name}_ahead"))
        result_cols[name] = make_struct(
            value=col(name),
            step_flag=col(f"{name}_step_flag"),
            min_flag=col(f"{name}_min_flag"),
            filled_value=coalesce(name, interpolated),
            was_filled=isnull(name) & isnotnull(f"{name}_before"),
            **(
                {"is_gap": isnull(name) & isnotnull(f"{name}_any_before")}
                if mark_gaps
                else {}
            ),
        )
    return flag_reports(reports, limits, **measures).select(
        *REPORT_KEY, *aliased_columns(**result_cols)
    )


def unpivot_variables(reports: DataFrame) -> DataFrame:
    """Unpivot per-variable struct columns into one row per report and ``variable``."""
    variables = (name for name in reports.columns if name not in REPORT_KEY)
    return reports.select(
        *REPORT_KEY,
        inline_structs(
            struct(*aliased_columns(variable=name), f"{name}.*") for name in variables
        ),
    )


def count_flags(
    checked_df: DataFrame, *keys: str, filled: str = "was_filled"
) -> DataFrame:
    """Count the total, flagged and ``filled`` values per key in the output of ``check_and_fill``."""
    return (
        unpivot_variables(checked_df).groupBy(*keys).agg(*flag_count_aggregates(filled))
    )


def flag_count_aggregates(filled: str) -> list[Column]:
    """Return the aggregate expressions of ``count_flags``, for use on the output of ``unpivot_variables``."""
    is_flagged = col("step_flag") | col("min_flag")
    return aliased_columns(
        n_reports=count("*"), n_flagged=count_if(is_flagged), n_filled=count_if(filled)
    )


def repair_values(reports: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Return one row per report and variable with its ``status`` and ``clean_value``.

    Missing, infinite and flagged values are replaced by time-weighted interpolation between the nearest good values.
    """
    reports, limits = _select_applicable_limits(reports, limits)
    status_cols, measures, result_cols = {}, {}, {}
    for name in limits:
        is_suspect = (
            col(f"{name}_step_flag") | col(f"{name}_min_flag") | ~is_finite(name)
        )
        status_cols[f"{name}_status"] = (
            when(isnull(name), "missing").when(is_suspect, "flagged").otherwise("good")
        )
        status = col(f"{name}_status")
        value, ts = (
            when(status == "good", col(col_name)) for col_name in (name, "valid_ts")
        )
        measures[f"{name}_before"], measures[f"{name}_after"] = LastNonNull(
            value
        ), NextNonNull(value)
        measures[f"{name}_since"], measures[f"{name}_until"] = LastNonNull(
            ts
        ), NextNonNull(ts)
        seconds_since = seconds_between(f"{name}_since", "valid_ts")
        seconds_until = seconds_between("valid_ts", f"{name}_until")
        result_cols[name] = make_struct(
            status=status,
            clean_value=coalesce(
                value, _interpolate(name, seconds_since, seconds_until)
            ),
        )
    status_df = flag_reports(reports, limits).select(
        *REPORT_KEY, CHUNK_COLUMN, *limits, *aliased_columns(**status_cols)
    )
    scanned_df = ChunkedSeries(["station"], ["valid_ts"]).scan(status_df, **measures)
    return unpivot_variables(
        scanned_df.select(*REPORT_KEY, *aliased_columns(**result_cols))
    )


def check_consistency(reports: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Report whether each series passes the step check and when it fails, per station and variable with a step limit.

    ``n_flagged_per_hour`` counts the violations that remain when the limit is scaled by the hours between reports.
    """
    step_limits = {
        name: limit for name, limit in limits.items() if limit.max_change is not None
    }
    reports, limits = _select_applicable_limits(reports, step_limits)
    flagged_df = flag_reports(reports, limits, previous_ts=Lag("valid_ts")).withColumn(
        "hours", greatest(seconds_between("previous_ts", "valid_ts") / HOUR, lit(1.0))
    )
    aggregates = {
        name: make_struct(
            variable=name,
            flagged_times=sort_array(
                collect_list(when(col(f"{name}_step_flag"), col("valid_ts")))
            ),
            n_flagged_per_hour=count_if(
                col(f"{name}_change") > limit.max_change * col("hours")
            ),
        )
        for name, limit in limits.items()
    }
    station_summary_df = flagged_df.groupBy("station").agg(
        *aliased_columns(n_reports=count("*"), **aggregates)
    )
    return station_summary_df.select(
        "station", "n_reports", inline_structs(aggregates)
    ).select(
        "station",
        "variable",
        "n_reports",
        (size("flagged_times") == 0).alias("is_consistent"),
        "flagged_times",
        "n_flagged_per_hour",
    )


def compute_pass_rates(reports: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Compute the checked and flagged value counts, percentage pass rate and alert level per station and date."""
    reports, limits = _select_applicable_limits(reports, limits)
    daily_counts_df = (
        flag_reports(reports, limits)
        .groupBy("station", CHUNK_COLUMN, to_date("valid_ts").alias("obs_date"))
        .agg(
            *aliased_columns(
                n_points=sum(count(name) for name in limits),
                n_step=sum(count_if(f"{name}_step_flag") for name in limits),
                n_minimum=sum(count_if(f"{name}_min_flag") for name in limits),
            )
        )
    )
    rate = col("pass_rate")
    level = (
        when(rate < CRITICAL_PASS_RATE, "critical")
        .when(rate < WARNING_PASS_RATE, "warning")
        .when(rate.isNotNull(), "ok")
    )
    pass_rates_df = daily_counts_df.withColumn(
        "pass_rate",
        expr("try_divide(100D * (n_points - n_step - n_minimum), n_points)"),
    )
    return pass_rates_df.withColumn("level", level).drop(CHUNK_COLUMN)


def find_robust_outliers(reports: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Find finite outliers by modified z-score, using each series' exact median and median absolute deviation (``mad``)."""
    series_key = ["station", "variable"]
    values_df = reports.unpivot(
        list(REPORT_KEY), list(variables), "variable", "value"
    ).where(is_finite("value"))
    counts_df = materialize(count_values(values_df, series_key, col("value")))
    medians_df = materialize(
        compute_exact_quantiles(counts_df, series_key, {"median": 0.5})
    )
    deviations_df = counts_df.join(medians_df, series_key).withColumn(
        "value", F.abs(col("value") - col("median"))
    )
    stats_df = compute_exact_quantiles(
        deviations_df, [*series_key, "median"], {"mad": 0.5}
    ).where("mad > 0")
    station_stats_df = stats_df.groupBy("station").agg(
        collect_list(struct("variable", "median", "mad")).alias("norms")
    )
    score = try_divide(ROBUST_SCORE_SCALE * (col("value") - col("median")), "mad")
    return (
        reports.join(broadcast_if_small(station_stats_df), "station")
        .select("*", inline("norms"))
        .withColumn(
            "value", finite(lookup("variable", {name: col(name) for name in variables}))
        )
        .select(*REPORT_KEY, "variable", "value", "median", "mad", score.alias("score"))
        .where(F.abs("score") > ROBUST_SCORE_LIMIT)
    )


def _select_applicable_limits(
    reports: DataFrame, limits: Mapping[str, Limits]
) -> tuple[DataFrame, Mapping[str, Limits]]:
    """Return the reports and the limits for the variables they contain.

    If they contain none, return an empty DataFrame with the variable columns added, along with all the limits.
    """
    applicable_limits = {
        name: limit for name, limit in limits.items() if name in reports.columns
    }
    if applicable_limits:
        return reports, applicable_limits
    return (
        reports.withColumns(dict.fromkeys(limits, lit(None).cast("double"))).limit(0),
        limits,
    )


def _interpolate(
    variable: str, distance_before: Column, distance_after: Column
) -> Column:
    """Interpolate linearly between ``<variable>_before`` and ``<variable>_after``, falling back to the former."""
    before = col(f"{variable}_before")
    after = col(f"{variable}_after")
    return coalesce(
        before
        + (after - before) * distance_before / (distance_before + distance_after),
        before,
    )
