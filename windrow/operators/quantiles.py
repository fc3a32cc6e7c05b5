"""Approximate and exact quantiles for groups too large for a single task.

Spark's ``percentile`` collects all distinct values of a group in one buffer. For exact quantiles, a histogram of
narrow, order-preserving bins first locates the bin containing each target rank; only that bin's values are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    log1p,
    percentile,
    percentile_approx,
    rint,
    signum,
    when,
)

from windrow.functions.columns import make_struct, inline_structs
from windrow.functions.numbers import clamp

GRID_LIMIT = 200.0

# Bins are log-scaled: about 1/1024 wide near zero, and about 1/1024 of the value wide at large magnitudes.
_BIN_RESOLUTION = 1024

# This accuracy bounds the sketch's relative rank error at 1/10,000.
_SKETCH_ACCURACY = 10_000


def approx_quantiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate expression per named quantile, all computed from one mergeable sketch of bounded size."""
    sketch = percentile_approx(value, list(quantiles.values()), _SKETCH_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]


def gridded_quantile(
    value: Column, quantile: float, limit: float = GRID_LIMIT, step: float = 0.01
) -> Column:
    """Return a quantile aggregate accurate to within ``step``, with values clamped to ``[-limit, limit]``.

    The aggregation buffer is bounded by the grid size and, unlike a sketch, the result does not depend on row order.
    """
    return percentile(rint(clamp(value, -limit, limit) / step), quantile) * step


def count_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per key."""
    return df.groupBy(*keys, value.alias("value")).agg(count("*").alias("n"))


def compute_exact_quantiles(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with a column per named quantile, interpolated between the two nearest values.

    ``counts_df`` must hold finite values and their frequencies, as returned by ``count_values``. It is scanned twice.
    """
    binned_df = counts_df.withColumn(
        "_bin", floor(signum("value") * log1p(F.abs("value")) * _BIN_RESOLUTION)
    )
    target_bins_df = _locate_rank_bins(binned_df, keys, quantiles)
    bin_window = Window.partitionBy(*keys, "_bin", "_name", "_side").orderBy("value")
    candidates_df = binned_df.join(target_bins_df, [*keys, "_bin"]).withColumn(
        "_reached", F.sum("n").over(bin_window)
    )

    def get_bounding_value(name: str, side: str) -> Column:
        return F.min(
            when((col("_name") == name) & (col("_side") == side), col("value"))
        )

    def interpolate_quantile(name: str) -> Column:
        fraction = F.max(when(col("_name") == name, col("_fraction")))
        return (
            get_bounding_value(name, "below") * (1 - fraction)
            + get_bounding_value(name, "above") * fraction
        )

    at_or_above_rank_df = candidates_df.where("_reached > _rank")
    return at_or_above_rank_df.groupBy(*keys).agg(
        *(interpolate_quantile(name).alias(name) for name in quantiles)
    )


def _locate_rank_bins(
    binned_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Find the bin and the 0-based ``_rank`` within it for the ranks just below and above each quantile."""
    key_window = Window.partitionBy(*keys)
    histogram_df = (
        binned_df.groupBy(*keys, "_bin")
        .agg(F.sum("n").alias("_size"))
        .withColumn(
            "_before", F.sum("_size").over(key_window.orderBy("_bin")) - col("_size")
        )
        .withColumn("_total", F.sum("_size").over(key_window))
    )
    positions = {
        name: (col("_total") - 1) * quantile for name, quantile in quantiles.items()
    }
    ranks = inline_structs(
        make_struct(
            _name=name,
            _side=side,
            _rank=round_func(position) - col("_before"),
            _fraction=position % 1,
        )
        for name, position in positions.items()
        for side, round_func in (("below", floor), ("above", ceil))
    )
    return (
        histogram_df.select(*keys, "_bin", "_size", ranks)
        .where("_rank >= 0 AND _rank < _size")
        .drop("_size")
    )
