"""Split a series into overlapping chunks for window calculations with a bounded look-back and look-ahead."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence

from windrow.functions.columns import ColumnOrName, column
from windrow.functions.numbers import floor_div


def explode_overlapping_chunks(
    position: ColumnOrName, size: int, look_back: int | Column, look_ahead: int
) -> Column:
    """Explode to the index of each chunk of ``size`` positions that contains ``position``, overlap included."""
    position = column(position)
    return explode(
        sequence(
            floor_div(position - look_ahead, size),
            floor_div(position + look_back, size),
        )
    )


def apply_in_overlapping_chunks(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    size: int,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Apply a window calculation per chunk, using one shuffle and without loading a whole series into one task.

    ``transform`` receives the DataFrame and a window partitioned by series and chunk. Rows near a chunk boundary
    are replicated to the adjacent chunk as context, and the replicas are dropped afterwards.
    """
    replicated_df = df.withColumn(
        "_overlap",
        explode_overlapping_chunks(position_col, size, look_back, look_ahead),
    )
    transformed_df = transform(replicated_df, Window.partitionBy(*keys, "_overlap"))
    return transformed_df.where(col("_overlap") == floor_div(position_col, size)).drop(
        "_overlap"
    )
