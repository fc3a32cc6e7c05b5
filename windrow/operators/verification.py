"""Verification of gridded and ensemble forecasts against station observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
)

from windrow.config.feeds import MODELS, ForecastModel
from windrow.functions import geo, members, units
from windrow.functions.columns import (
    evaluate_once,
    lookup,
    aliased_columns,
    make_struct,
    inline_structs,
)
from windrow.functions.cycles import valid_time
from windrow.functions.numbers import is_finite
from windrow.functions.times import HOUR, time_bucket, time_bucket_ceil, seconds
from windrow.operators import grids
from windrow.operators.grids import CELL
from windrow.operators.quantiles import approx_quantiles
from windrow.sources.tables import ENSEMBLE_FORECASTS
from windrow.workspace import broadcast_if_small

RAIN_THRESHOLDS_MM = (1, 5, 25)
ERROR_QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
RELIABILITY_BINS = 10

# Ensemble event probabilities are for exceeding these thresholds: freezing point, 50 knots, 25 mm per hour.
EVENT_THRESHOLDS = {
    "temperature": 32.0,
    "wind_speed": 50.0,
    "precipitation": 25 / units.MM_PER_INCH,
}


def align_observations(
    observations: DataFrame, forecasts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each station's latest report in the hour ending at each forecast valid time (``forecast_ts``).

    The range join is bucketed by hour, so a report is only compared with the valid times in its own bucket.
    A valid time on the hour maps to one bucket; any other maps to two.
    """
    valid_ts = col("valid_ts")
    forecast_ts = col("forecast_ts")
    valid_times = forecasts.select(valid_time().alias("forecast_ts")).distinct()
    hour_buckets = valid_times.withColumn(
        "hour",
        explode(
            sequence(
                time_bucket(forecast_ts, HOUR), time_bucket_ceil(forecast_ts, HOUR)
            )
        ),
    )
    return (
        observations.withColumn("hour", time_bucket_ceil(valid_ts, HOUR))
        .join(broadcast_if_small(hour_buckets), "hour")
        .where((valid_ts <= forecast_ts) & (valid_ts > forecast_ts - seconds(HOUR)))
        .groupBy("station", "forecast_ts")
        .agg(F.max(struct("valid_ts", "report_id", *columns)).alias("report"))
        .select("station", "forecast_ts", *(f"report.{name}" for name in columns))
    )


def pair_grid_with_observations(
    blocks: DataFrame,
    observations: DataFrame,
    fields: Sequence[str],
    variables: Sequence[str],
    models: Sequence[ForecastModel] = tuple(MODELS.values()),
) -> DataFrame:
    """Join each station's observations to the fields at its nearest grid cell, per model, cycle and forecast hour."""
    blocks = grids.filter_surface_blocks(blocks, *fields).where(
        col("model").isin(*(model.name for model in models))
    )
    nearest_cells = inline_structs(
        make_struct(
            model=model.name, **geo.nearest_cell("lat", "lon", model.cells_per_degree)
        )
        for model in models
    )
    positions = observations.select("lat", "lon").distinct().dropna()
    forecast = grids.lookup_cell_values(
        blocks, positions.select(nearest_cells), fields
    ).withColumn("forecast_ts", valid_time())
    observed = align_observations(
        observations, blocks, ["lat", "lon", *variables]
    ).dropna(subset=["lat", "lon"])
    return observed.select("*", nearest_cells).join(
        forecast, ["model", *CELL, "forecast_ts"]
    )


def compute_error_scores(blocks: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean square error per model, variable and forecast hour."""
    errors = {
        "temperature": units.kelvin_to_celsius("TMP")
        - units.to_metric_units("temperature"),
        "wind_speed": geo.magnitude("UGRD", "VGRD")
        - units.to_metric_units("wind_speed"),
    }
    error = col("error")
    scores = aliased_columns(
        n_pairs=count("*"),
        bias=avg(error),
        mae=avg(F.abs(error)),
        rmse=sqrt(avg(error * error)),
    )
    return (
        pair_grid_with_observations(
            blocks, observations, ["TMP", "UGRD", "VGRD"], list(errors)
        )
        .select(
            "model",
            "fhr",
            inline_structs(
                make_struct(variable=name, error=value)
                for name, value in errors.items()
            ),
        )
        .where(is_finite(error))
        .groupBy("model", "variable", "fhr")
        .agg(*scores)
    )


def compute_rain_skill_scores(
    blocks: DataFrame,
    observations: DataFrame,
    thresholds_mm: Sequence[int] = RAIN_THRESHOLDS_MM,
) -> DataFrame:
    """Compute the hourly rain contingency table and its POD, FAR and CSI scores per model and threshold."""
    rain_columns = aliased_columns(
        forecast=lookup("model", {"gfs": col("PRATE") * HOUR, "hrrr": col("APCP")}),
        observed=units.to_metric_units("precipitation"),
    )
    contingency_tables = (
        pair_grid_with_observations(
            blocks, observations, ["PRATE", "APCP"], ["precipitation"]
        )
        .select("model", *rain_columns)
        .where(is_finite("forecast") & is_finite("observed"))
        .withColumn("threshold_mm", explode(lit(list(thresholds_mm))))
        .groupBy("model", "threshold_mm")
        .agg(
            expr(
                "count_if(forecast >= threshold_mm AND observed >= threshold_mm) AS hits"
            ),
            expr(
                "count_if(forecast < threshold_mm AND observed >= threshold_mm) AS misses"
            ),
            expr(
                "count_if(forecast >= threshold_mm AND observed < threshold_mm) AS false_alarms"
            ),
            expr(
                "count_if(forecast < threshold_mm AND observed < threshold_mm) AS correct_negatives"
            ),
        )
    )
    return contingency_tables.selectExpr(
        "*",
        "try_divide(hits, hits + misses) AS pod",
        "try_divide(false_alarms, hits + false_alarms) AS far",
        "try_divide(hits, hits + misses + false_alarms) AS csi",
    )


def filter_valid_ensembles(ensembles: DataFrame) -> DataFrame:
    """Deduplicate ensemble forecasts, keep only their valid ``members`` and add those members' ``mean_value``."""
    return (
        ENSEMBLE_FORECASTS.once(ensembles)
        .withColumn("members", evaluate_once(members.valid_members("members")))
        .withColumn("mean_value", members.member_mean("members"))
    )


def with_spread(forecasts: DataFrame) -> DataFrame:
    """Add the ensemble ``spread`` to the output of ``filter_valid_ensembles``."""
    with_mean = forecasts.withColumn("mean_value", evaluate_once(col("mean_value")))
    return with_mean.withColumn(
        "spread", members.member_spread("members", "mean_value")
    )


def summarize_ensembles(ensembles: DataFrame) -> DataFrame:
    """Compute each ensemble forecast's mean, spread, range and probability of exceeding its event threshold."""
    return with_spread(filter_valid_ensembles(ensembles)).select(
        *ENSEMBLE_FORECASTS.identity,
        size("members").cast("long").alias("n_members"),
        "mean_value",
        "spread",
        *aliased_columns(
            min_value=array_min("members"),
            max_value=array_max("members"),
            probability=_event_probability(),
        ),
    )


def ensemble_cases(
    ensembles: DataFrame,
    observations: DataFrame,
    variables: Sequence[str] = tuple(EVENT_THRESHOLDS),
) -> DataFrame:
    """Join ensembles that have valid members to the finite ``observed`` value at their ``forecast_ts``."""
    ensembles = ensembles.where(col("variable").isin(*variables))
    return (
        filter_valid_ensembles(ensembles)
        .where(size("members") > 0)
        .withColumn("forecast_ts", valid_time())
        .join(
            align_observations(observations, ensembles, variables),
            ["station", "forecast_ts"],
        )
        .withColumn(
            "observed", lookup("variable", {name: col(name) for name in variables})
        )
        .where(is_finite("observed"))
        .drop(*variables)
    )


def compute_probabilistic_scores(cases: DataFrame) -> DataFrame:
    """Compute the mean CRPS and Brier score of ``ensemble_cases`` per variable and forecast hour."""
    return cases.groupBy("variable", "fhr").agg(
        *aliased_columns(
            n_cases=count("*"),
            crps=avg(members.ranked_probability_score("members", "observed")),
            brier=avg(F.pow(_event_probability() - _event_observed(), 2)),
        )
    )


def compute_reliability(cases: DataFrame) -> DataFrame:
    """Compute the observed event frequency of ``ensemble_cases`` per variable and 10% forecast probability bin."""
    with_counts = cases.withColumns(
        {
            "k": members.count_members_above("members", _event_threshold()),
            "n": size("members"),
        }
    )
    probability_bin = expr(
        f"least(int({RELIABILITY_BINS} * k div n), {RELIABILITY_BINS - 1})"
    )
    return with_counts.groupBy("variable", probability_bin.alias("bin")).agg(
        *aliased_columns(
            n_cases=count("*"),
            mean_probability=avg(expr("k / n")),
            observed_frequency=avg(_event_observed()),
        )
    )


def compute_error_quantiles(cases: DataFrame) -> DataFrame:
    """Compute approximate quantiles of observed minus ensemble mean per variable and forecast hour of ``ensemble_cases``."""
    quantiles = approx_quantiles(col("observed") - col("mean_value"), ERROR_QUANTILES)
    return cases.groupBy("variable", "fhr").agg(count("*").alias("n_cases"), *quantiles)


def _event_threshold() -> Column:
    return lookup("variable", EVENT_THRESHOLDS)


def _event_probability() -> Column:
    return try_divide(
        members.count_members_above("members", _event_threshold()), size("members")
    )


def _event_observed() -> Column:
    return (col("observed") > _event_threshold()).cast("double")
