"""Nowcast the probability of a rain echo in each global grid cell at lead times of 30 and 60 minutes.

The random forest's features are a cell's current and lagged reflectivity, the reflectivity of its eight neighbours
(from which it learns the prevailing drift) and cloud-top temperature. Features never use data from after their
30-minute slot.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    pmod,
    var_pop,
    when,
)

from windrow.config.feeds import GFS
from windrow.functions import geo
from windrow.functions.columns import (
    aliased_columns,
    fill_null,
    make_struct,
    inline_structs,
)
from windrow.functions.times import MINUTE, floor_time, seconds
from windrow.models.training import (
    MAX_TRAINING_ROWS,
    bounded_sample,
    brier_score,
    classify,
    fit_and_save,
    with_features,
)
from windrow.operators import fusion, radar
from windrow.operators.grids import CELL
from windrow.operators.raster import NEIGHBOURS
from windrow.sources.tables import RADAR_RAYS

SLOT_MINUTES = 30
LEAD_TIMES_MINUTES = (30, 60)
ECHO_DBZ = 20.0
# Fill values for reflectivity where a radar detected no echo, and for any feature with no observation.
CLEAR_DBZ = -30.0
MISSING_FILL_VALUE = -60.0

SLOT_CELL_KEY = ["slot_ts", *CELL]
_CELL_FEATURES = ("dbz", "echo_share", "n_gates", "coldest", "infrared")
# The (minutes, rows, columns) offset of each neighbour and lag reflectivity feature.
_CONTEXT_FEATURE_OFFSETS = {
    **{
        f"dbz_{name}": (0, row_offset, col_offset)
        for name, (row_offset, col_offset) in NEIGHBOURS.items()
    },
    **{
        f"dbz_{minutes}_ago": (-minutes, 0, 0)
        for minutes in (SLOT_MINUTES, 2 * SLOT_MINUTES)
    },
}


def aggregate_coverage(rays: DataFrame, tiles: DataFrame) -> DataFrame:
    """Aggregate radar and infrared observations for each slot and cell covered by at least one radar gate."""

    def build_group_keys() -> list[Column]:
        slot_ts = floor_time("scan_ts", SLOT_MINUTES * MINUTE)
        return aliased_columns(
            slot_ts=slot_ts, **geo.nearest_cell("lat", "lon", GFS.cells_per_degree)
        )

    grouped_gates = radar.reflectivity_points(
        RADAR_RAYS.once(rays), with_empty=True
    ).groupBy(*build_group_keys())
    echo_share = count_if(col("dbz") >= ECHO_DBZ) / count("*")
    radar_df = grouped_gates.agg(
        *aliased_columns(
            dbz=fill_null(F.max("dbz"), CLEAR_DBZ),
            echo_share=echo_share,
            n_gates=count("*"),
        )
    )
    grouped_pixels = fusion.get_infrared_pixels(tiles).groupBy(*build_group_keys())
    infrared_df = grouped_pixels.agg(
        *aliased_columns(coldest=F.min("value"), infrared=avg("value"))
    )
    return radar_df.join(infrared_df, SLOT_CELL_KEY, "left")


def build_examples(coverage_df: DataFrame) -> DataFrame:
    """Build one example per ``aggregate_coverage`` row and ``lead_minutes``.

    Each example has the features, ``echo_now`` and the label ``echo_later``, which is null if unknown.
    """
    offsets = {
        **_CONTEXT_FEATURE_OFFSETS,
        **{f"dbz_in_{lead}": (lead, 0, 0) for lead in LEAD_TIMES_MINUTES},
    }
    # Fan out each cell's reflectivity to every key that needs it, so one groupBy replaces a self-join per offset.
    target_keys = inline_structs(
        make_struct(
            slot_ts=col("slot_ts") - seconds(minutes * MINUTE),
            lat_idx=col("lat_idx") - row_offset,
            lon_idx=pmod(col("lon_idx") - col_offset, lit(360 * GFS.cells_per_degree)),
            role=offset_idx,
        )
        for offset_idx, (minutes, row_offset, col_offset) in enumerate(offsets.values())
    )
    pivot_cols = (
        F.max(when(col("role") == offset_idx, col("dbz"))).alias(name)
        for offset_idx, name in enumerate(offsets)
    )
    context_df = (
        coverage_df.select("dbz", target_keys).groupBy(*SLOT_CELL_KEY).agg(*pivot_cols)
    )
    lead_labels = inline_structs(
        make_struct(lead_minutes=lead, echo_later=col(f"dbz_in_{lead}") >= ECHO_DBZ)
        for lead in LEAD_TIMES_MINUTES
    )
    echo_now = (col("dbz") >= ECHO_DBZ).alias("echo_now")
    return coverage_df.join(context_df, SLOT_CELL_KEY).select(
        *SLOT_CELL_KEY,
        echo_now,
        lead_labels,
        *_CELL_FEATURES,
        *_CONTEXT_FEATURE_OFFSETS,
    )


def train(training_df: DataFrame, path: str, max_rows: int = MAX_TRAINING_ROWS) -> None:
    """Train on ``build_examples`` rows, downsampled to about ``max_rows`` if needed. Every row must have a label."""
    forest = RandomForestClassifier(
        numTrees=40,
        maxDepth=8,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    fit_and_save(
        forest,
        _prepare_features(bounded_sample(training_df, max_rows)),
        path,
        "echo_later",
    )


def predict(examples: DataFrame, path: str) -> DataFrame:
    """Add the ``probability`` of an echo at each row's lead time."""
    return classify(
        RandomForestClassificationModel.load(path),
        _prepare_features(examples),
        "probability",
    )


def scores(predictions: DataFrame) -> DataFrame:
    """Compute Brier scores per lead time for the model, a persistence baseline and the best constant forecast."""
    return (
        predictions.where(isnotnull("echo_later"))
        .groupBy("lead_minutes")
        .agg(
            *aliased_columns(
                n_cases=count("*"),
                brier=brier_score("probability", "echo_later"),
                unchanged_brier=brier_score(
                    col("echo_now").cast("double"), "echo_later"
                ),
                constant_brier=var_pop(col("echo_later").cast("double")),
            )
        )
    )


def _prepare_features(examples: DataFrame) -> DataFrame:
    neighbour_cols = [f"dbz_{name}" for name in NEIGHBOURS]
    side_maxima = [
        greatest(*(f"dbz_{name}" for name in NEIGHBOURS if side in name))
        for side in "nesw"
    ]
    n_echoes = sum(
        fill_null(col(name) >= ECHO_DBZ, False).cast("int") for name in neighbour_cols
    )
    features = [
        "lead_minutes",
        *_CELL_FEATURES,
        *_CONTEXT_FEATURE_OFFSETS,
        *side_maxima,
        greatest(*neighbour_cols),
        n_echoes,
    ]
    trend = fill_null(col("dbz") - col(f"dbz_{SLOT_MINUTES}_ago"), 0.0)
    return with_features(
        examples,
        [*(fill_null(feature, MISSING_FILL_VALUE) for feature in features), trend],
    )
