"""Classify radar echoes as ground clutter or weather.

Clutter is stationary, so Doppler velocity and spectrum width identify it, but many volumes and gates lack
these moments. Gates with unambiguous Doppler readings provide the labels for a decision tree that uses only
beam geometry and reflectivity texture along the ray. The tree classifies all remaining gates.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    size,
    transform,
    try_divide,
    when,
)

from windrow.config.feeds import RADAR_MOMENTS
from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.numbers import nan_to_null
from windrow.models.training import (
    MAX_TRAINING_ROWS,
    bounded_sample,
    classify,
    fit_and_save,
    with_features,
)
from windrow.operators import radar
from windrow.sources.tables import RADAR_RAYS

# Labelling thresholds in m/s: an echo within both is clutter, and one at or above twice either is weather.
STATIONARY_VELOCITY = 1.0
STATIONARY_SPECTRUM_WIDTH = 0.5
# Fill value for a neighbouring gate with no echo.
NO_ECHO_DBZ = -10.0

GATE_KEY = (*RADAR_RAYS.identity, "gate")
FEATURES = (
    "range_m",
    "elevation_deg",
    "gate_spacing_m",
    "dbz",
    "spike",
    "step",
    "roughness",
)


def build_examples(rays: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for every echo, and the ``is_still`` label where the Doppler moments are unambiguous."""
    dbz_diffs = {offset: _dbz_difference(offset) for offset in (-2, -1, 1, 2)}
    return radar.to_gates(RADAR_RAYS.once(rays), "reflectivity").select(
        *GATE_KEY,
        "range_m",
        "elevation_deg",
        "gate_spacing_m",
        *aliased_columns(
            dbz=col("value"),
            spike=fill_null(least(dbz_diffs[-1], dbz_diffs[1]), 0.0),
            step=fill_null(greatest(dbz_diffs[-1], dbz_diffs[1]), 0.0),
            roughness=fill_null(greatest(*dbz_diffs.values()), 0.0),
            is_still=_is_stationary(),
        ),
    )


def get_labelled_echoes(rays: DataFrame) -> DataFrame:
    """Return the echoes that have a label, without features. Duplicates are kept to avoid a shuffle."""
    return radar.to_gates(rays, "reflectivity").where(_is_stationary().isNotNull())


def train(training_df: DataFrame, path: str, max_rows: int = MAX_TRAINING_ROWS) -> None:
    """Train on the labelled ``build_examples`` rows, downsampled to about ``max_rows`` if needed."""
    tree = DecisionTreeClassifier(
        maxDepth=7, maxBins=64, minInstancesPerNode=5, impurity="entropy", seed=1
    )
    examples = bounded_sample(training_df.where(isnotnull("is_still")), max_rows)
    fit_and_save(tree, with_features(examples, FEATURES), path, "is_still")


def predict(echoes: DataFrame, path: str) -> DataFrame:
    """Add the tree's ``clutter_probability`` and ``is_clutter``, for which the Doppler label takes precedence."""
    tree = DecisionTreeClassificationModel.load(path)
    scored_df = classify(tree, with_features(echoes, FEATURES), "clutter_probability")
    return scored_df.withColumn(
        "is_clutter", coalesce("is_still", col("clutter_probability") > 0.5)
    )


def scores(predictions: DataFrame) -> DataFrame:
    """Compute the precision and recall of the tree alone against the Doppler labels."""
    true_positives = count_if(expr("is_still AND clutter_probability > 0.5"))
    return predictions.where(isnotnull("is_still")).agg(
        *aliased_columns(
            n_cases=count("*"),
            precision=try_divide(
                true_positives, count_if(col("clutter_probability") > 0.5)
            ),
            recall=try_divide(true_positives, count_if("is_still")),
        )
    )


def mask(rays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Deduplicate the rays and set clutter gates to null in every moment."""
    ray_key = list(RADAR_RAYS.identity)
    clutter_df = (
        predictions.where("is_clutter")
        .groupBy(*ray_key)
        .agg(collect_list("gate").alias("clutter"))
    )

    def mask_moment(col_name: str) -> Column:
        masked = transform(
            col_name, lambda value, gate: when(~array_contains("clutter", gate), value)
        )
        return when(isnull("clutter"), col(col_name)).otherwise(masked)

    masked_moments = {
        moment.ray_column: mask_moment(moment.ray_column) for moment in RADAR_MOMENTS
    }
    return (
        RADAR_RAYS.once(rays)
        .join(clutter_df, ray_key, "left")
        .withColumns(masked_moments)
        .drop("clutter")
    )


def _is_stationary() -> Column:
    speed = F.abs(_moment_at_offset("velocity"))
    width = _moment_at_offset("spectrum_width")
    is_clutter = (speed <= STATIONARY_VELOCITY) & (width <= STATIONARY_SPECTRUM_WIDTH)
    is_weather = (speed >= 2 * STATIONARY_VELOCITY) | (
        width >= 2 * STATIONARY_SPECTRUM_WIDTH
    )
    return when(is_clutter, True).when(is_weather, False)


def _moment_at_offset(moment: str, offset: int = 0) -> Column:
    return nan_to_null(get(moment, col("gate") + offset))


def _dbz_difference(offset: int) -> Column:
    """Return this gate's dBZ minus that of the gate at ``offset`` along the ray, or null if it is out of bounds."""
    in_bounds = (col("gate") + offset).between(0, size("reflectivity") - 1)
    return when(
        in_bounds,
        col("value")
        - fill_null(_moment_at_offset("reflectivity", offset), NO_ECHO_DBZ),
    )
