"""Predict the risk of infrastructure failure per grid cell and hour from forecast weather and terrain.

A logistic regression is trained on recorded outages when they are available. Otherwise it uses damaging weather
in the latest cycle's analysis as a proxy label, and the risk is the probability of such weather.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from itertools import combinations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    max_by,
    struct,
    var_pop,
    when,
)

from windrow.config.feeds import GFS, MODELS
from windrow.functions import geo, units
from windrow.functions.columns import (
    aliased_columns,
    fill_null,
    make_struct,
    inline_structs,
)
from windrow.functions.cycles import model_attribute, valid_time
from windrow.functions.times import HOUR, floor_time
from windrow.models.training import (
    MAX_TRAINING_ROWS,
    bounded_sample,
    brier_score,
    classify,
    fit_and_save,
    with_features,
)
from windrow.operators import grids, terrain
from windrow.operators.grids import CELL
from windrow.sources import files

OUTAGE_SCHEMA = "ts timestamp_ntz, lat double, lon double"

# Damage thresholds for lines on flat terrain: gale-force wind, heavy rain and freezing rain.
DAMAGING_WIND_MPS = 17.0
DAMAGING_RAIN_MM_H = 20.0
DAMAGING_ICE_MM_H = 2.0
# Ridges accelerate wind and slopes concentrate rain, so both loads scale by up to 1.5x, reached at this ruggedness.
RUGGED_TERRAIN_M = 200.0
# Default cap on weather loads, as a multiple of the damage threshold.
DEFAULT_MAX_LOAD = 2.0

# The causes that risk is attributed to, and the input columns of each.
FEATURES_BY_CAUSE = {
    "wind": ("wind_mps",),
    "precipitation": ("rain_mm_h", "temperature_c"),
    "terrain": ("elevation", "ruggedness"),
}
EXPLANATION_COLUMN_TYPES = {
    **dict.fromkeys(
        ["risk", "baseline", *(f"{cause}_contribution" for cause in FEATURES_BY_CAUSE)],
        "double",
    ),
    "leading_cause": "string",
}

VARIABLES = ("UGRD", "VGRD", "PRATE", "TMP")
FORECAST_CELL_KEY = ["model", "cycle_ts", "fhr", *CELL]
_CELL_TIME_KEY = ["model", *CELL, "valid_ts"]


def build_conditions(blocks: DataFrame, height_sums: DataFrame) -> DataFrame:
    """Return wind, rain, temperature and terrain for every surface cell of every forecast, with null where unknown."""
    weather_cols = aliased_columns(
        valid_ts=valid_time(),
        wind_mps=geo.magnitude("UGRD", "VGRD"),
        rain_mm_h=col("PRATE") * HOUR,
        temperature_c=units.kelvin_to_celsius("TMP"),
    )
    surface_df = grids.pivot_variables(grids.filter_surface_blocks(blocks), VARIABLES)
    position = geo.cell_position(*CELL, model_attribute("model", "cells_per_degree"))
    global_grid_cols = {
        "own": struct(*CELL),
        **geo.nearest_cell(*position.values(), GFS.cells_per_degree),
    }
    with_terrain = grids.join_cell_attributes(
        surface_df.withColumns(global_grid_cols), terrain.relief(height_sums)
    )
    return with_terrain.select(
        "model", "cycle_ts", "fhr", "own.*", *weather_cols, "elevation", "ruggedness"
    )


def build_examples(forecasts: DataFrame, outages: DataFrame | None = None) -> DataFrame:
    """Add the ``failed`` label to the ``build_conditions`` rows that have an analysis (a cycle's first forecast hours).

    ``outages`` must match ``OUTAGE_SCHEMA``. If it is omitted, the label comes from the analysis itself and only
    earlier cycles produce examples, which prevents label leakage.
    """
    forecasts = forecasts.dropna(how="all", subset=["wind_mps", "rain_mm_h"])
    analysis_df = (
        forecasts.where(
            col("fhr").between(0, model_attribute("model", "cycle_hours") - 1)
        )
        .groupBy(*_CELL_TIME_KEY)
        .agg(
            *aliased_columns(
                failed=max_by(_is_damaging(), "cycle_ts"), analysis_ts=F.max("cycle_ts")
            )
        )
    )
    labelled_df = forecasts.join(analysis_df, _CELL_TIME_KEY)
    if outages is None:
        return labelled_df.where("cycle_ts < analysis_ts")
    model_cells = inline_structs(
        make_struct(model=m.name, **geo.nearest_cell("lat", "lon", m.cells_per_degree))
        for m in MODELS.values()
    )
    outage_labels = outages.select(
        model_cells, *aliased_columns(valid_ts=floor_time("ts", HOUR), failed=True)
    ).distinct()
    return (
        labelled_df.drop("failed")
        .join(outage_labels, _CELL_TIME_KEY, "left")
        .fillna({"failed": False})
    )


def train(
    training_df: DataFrame,
    path: str,
    max_rows: int = MAX_TRAINING_ROWS,
    largest_load: float = DEFAULT_MAX_LOAD,
) -> None:
    """Train on ``build_examples`` rows, downsampled to about ``max_rows`` if needed.

    Weather loads are capped at ``largest_load`` times the damage threshold. The cap is saved with the model.
    """
    regression = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4)
    features_df = with_features(
        bounded_sample(training_df, max_rows), _build_features(largest_load)
    )
    fit_and_save(regression, features_df, path, "failed")
    files.write_record(
        training_df.sparkSession,
        f"{path}/features.json",
        {"largest_load": largest_load},
    )


def predict(forecasts: DataFrame, path: str) -> DataFrame:
    """Add ``risk``, using the same features as in training. Models saved without a load cap use the default."""
    features_df = with_features(
        forecasts, _build_features(_read_max_load(forecasts, path))
    )
    return classify(LogisticRegressionModel.load(path), features_df, "risk")


def explain(forecasts: DataFrame, path: str) -> DataFrame:
    """Add the ``EXPLANATION_COLUMN_TYPES`` columns, which decompose risk into a ``baseline`` plus per-cause contributions.

    The baseline is the risk of a calm, dry cell with unknown terrain. Causes interact (ridges accelerate wind, for
    example), so each contribution is an exact Shapley value: the cause's marginal contribution averaged over all
    orderings of the causes. ``leading_cause`` is the largest contributor, or null if no contribution is positive. Rows
    are processed independently, with no shuffle.
    """
    model = LogisticRegressionModel.load(path)
    largest_load = _read_max_load(forecasts, path)
    subsets = [
        frozenset(subset)
        for size in range(len(FEATURES_BY_CAUSE) + 1)
        for subset in combinations(FEATURES_BY_CAUSE, size)
    ]

    def compute_risk(causes: frozenset[str]) -> Column:
        terms = zip(
            model.coefficients.toArray().tolist(), _build_features(largest_load, causes)
        )
        return 1 / (
            1
            + exp(-model.intercept - sum(weight * feature for weight, feature in terms))
        )

    risks = {causes: col(f"_risk_{i}") for i, causes in enumerate(subsets)}
    contributions = {
        f"{cause}_contribution": sum(
            (risks[subset | {cause}] - risks[subset])
            / (
                len(FEATURES_BY_CAUSE)
                * math.comb(len(FEATURES_BY_CAUSE) - 1, len(subset))
            )
            for subset in subsets
            if cause not in subset
        )
        for cause in FEATURES_BY_CAUSE
    }
    max_contribution = greatest(*contributions)
    leading_cause = coalesce(
        *(
            when(col(col_name) == max_contribution, cause)
            for cause, col_name in zip(FEATURES_BY_CAUSE, contributions)
        )
    )
    return (
        forecasts.withColumns(
            {f"_risk_{i}": compute_risk(causes) for i, causes in enumerate(subsets)}
        )
        .select(
            *forecasts.columns,
            *aliased_columns(
                risk=risks[subsets[-1]], baseline=risks[subsets[0]], **contributions
            ),
        )
        .withColumn("leading_cause", when(max_contribution > 0, leading_cause))
    )


def scores(predictions: DataFrame) -> DataFrame:
    """Compute Brier scores for the model, a damage-threshold baseline and the best constant forecast."""
    return predictions.agg(
        *aliased_columns(
            n_cases=count("*"),
            brier=brier_score("risk", "failed"),
            threshold_brier=brier_score(_is_damaging().cast("double"), "failed"),
            constant_brier=var_pop(col("failed").cast("double")),
        )
    )


def _read_max_load(forecasts: DataFrame, path: str) -> float:
    spark = forecasts.sparkSession
    config_path = f"{path}/features.json"
    return (
        files.read_record(spark, config_path)["largest_load"]
        if files.exists(spark, config_path)
        else DEFAULT_MAX_LOAD
    )


def _mask_other_causes(causes: Collection[str]) -> dict[str, Column]:
    """Return the input columns by name, replacing those that do not belong to ``causes`` with null."""
    null_col = lit(None).cast("double")
    return {
        name: col(name) if cause in causes else null_col
        for cause, names in FEATURES_BY_CAUSE.items()
        for name in names
    }


def _is_damaging(causes: Collection[str] = tuple(FEATURES_BY_CAUSE)) -> Column:
    return greatest(*_compute_load_ratios(1.0, causes)) >= 1


def _compute_load_ratios(largest_load: float, causes: Collection[str]) -> list[Column]:
    """Return wind, rain and ice relative to the damage thresholds for the cell's terrain, assumed flat if unknown."""
    inputs = _mask_other_causes(causes)
    exposure = 1 + _clip_non_negative(1.0, inputs["ruggedness"] / RUGGED_TERRAIN_M) / 2
    loads = (
        inputs["wind_mps"] * exposure / DAMAGING_WIND_MPS,
        inputs["rain_mm_h"] * exposure / DAMAGING_RAIN_MM_H,
        when(inputs["temperature_c"] <= 0, inputs["rain_mm_h"] / DAMAGING_ICE_MM_H),
    )
    return [_clip_non_negative(largest_load, load) for load in loads]


def _clip_non_negative(upper_bound: float, value: Column) -> Column:
    """Clip ``value`` to the range from 0 to ``upper_bound``. Null becomes 0."""
    return least(greatest(value, lit(0.0)), lit(upper_bound))


def _build_features(
    largest_load: float, causes: Collection[str] = tuple(FEATURES_BY_CAUSE)
) -> list[Column]:
    loads = _compute_load_ratios(largest_load, causes)
    inputs = _mask_other_causes(causes)
    terrain_features = [
        *(fill_null(inputs[name], 0.0) for name in FEATURES_BY_CAUSE["terrain"]),
        inputs["elevation"].isNull().cast("double"),
    ]
    return [
        *loads,
        greatest(*loads),
        _is_damaging(causes).cast("double"),
        *terrain_features,
    ]
