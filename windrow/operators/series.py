"""Skew-resistant window functions over ordered series, which avoid putting a whole series in one task.

A window partitioned by station sends all rows of a high-volume station to one task. ``ChunkedSeries.scan`` instead
splits each series into chunks (e.g. days) and works in three steps:

1. Run ordinary window functions within each chunk.
2. Aggregate each chunk to one summary row, then run a window over the summaries to compute the value each chunk
   inherits from the others, however far apart they are.
3. Join the inherited values back to the chunk's rows.

The result equals that of a window over the whole series, regardless of the chunk boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lag,
    last,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from windrow.functions.columns import ColumnOrName, column, aliased_columns, fill_null

CHUNK_COLUMN = "_piece"
_POSITION_COLUMN = "_position"
_OFFSET_COLUMN = "_offset"


class WindowMeasure(ABC):
    """Base class for a window function that is computed per chunk and then combined across the series."""

    # Whether the chunk summary needs row numbers, which requires a sort.
    counts_rows = False

    def __init__(self, value: ColumnOrName):
        self.value = column(value)

    @abstractmethod
    def within(self, value: str, row_window: WindowSpec) -> Column:
        """Compute the measure using only the rows in the current chunk."""

    @abstractmethod
    def summary(self, value: str, order: Column) -> Column:
        """Aggregate a chunk to the summary value that other chunks need."""

    @abstractmethod
    def inherited(self, summary: str, chunk_window: WindowSpec) -> Column:
        """Compute the value a chunk inherits from the summaries of the other chunks."""

    def combine(self, within: str, inherited: str) -> Column:
        """Combine the within-chunk and inherited values into the measure over the whole series."""
        return coalesce(within, inherited)


class Lag(WindowMeasure):
    """The value in the previous row, even if it is null."""

    def within(self, value, row_window):
        return lag(value).over(row_window)

    def summary(self, value, order):
        return max_by(value, order)

    def inherited(self, summary, chunk_window):
        return lag(summary).over(chunk_window)

    def combine(self, within, inherited):
        return expr(f"IF({_POSITION_COLUMN} = 1, {inherited}, {within})")


class RunningSum(WindowMeasure):
    """The cumulative sum up to and including the current row, or 0 if all values so far are null."""

    def within(self, value, row_window):
        return F.sum(value).over(row_window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, value, order):
        return F.sum(value)

    def inherited(self, summary, chunk_window):
        return F.sum(summary).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, within, inherited):
        return fill_null(inherited, 0) + fill_null(within, 0)


class LastNonNull(WindowMeasure):
    """The last non-null value at or before the current row (forward fill)."""

    def within(self, value, row_window):
        return last(value, ignorenulls=True).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, value, order):
        return max_by(value, when(isnotnull(value), order))

    def inherited(self, summary, chunk_window):
        return expr(f"lag({summary}) IGNORE NULLS").over(chunk_window)


class NextNonNull(WindowMeasure):
    """The first non-null value strictly after the current row."""

    def within(self, value, row_window):
        return expr(f"lead({value}) IGNORE NULLS").over(row_window)

    def summary(self, value, order):
        return min_by(value, when(isnotnull(value), order))

    def inherited(self, summary, chunk_window):
        return self.within(summary, chunk_window)


class RowsSince(LastNonNull):
    """The number of rows since the condition was last true: 0 if it is true now, the row number if it never was."""

    counts_rows = True

    def __init__(self, condition: ColumnOrName):
        super().__init__(when(column(condition), col(_POSITION_COLUMN)))

    def inherited(self, summary, chunk_window):
        return fill_null(
            super().inherited(f"{summary} + {_OFFSET_COLUMN}", chunk_window), 0
        ) - col(_OFFSET_COLUMN)

    def combine(self, within, inherited):
        return col(_POSITION_COLUMN) - super().combine(within, inherited)


class RowsUntil(NextNonNull):
    """The number of rows until the condition is next true, or null if it is never true again."""

    counts_rows = True

    def __init__(self, condition: ColumnOrName):
        super().__init__(when(column(condition), col(_POSITION_COLUMN)))

    def inherited(self, summary, chunk_window):
        return super().inherited(f"{summary} + {_OFFSET_COLUMN}", chunk_window) - col(
            _OFFSET_COLUMN
        )

    def combine(self, within, inherited):
        return super().combine(within, inherited) - col(_POSITION_COLUMN)


@dataclass(frozen=True)
class ChunkedSeries:
    """A series partitioned by ``keys``, sorted by ascending ``order`` and split into chunks by the ``piece`` expression.

    Only identical rows may tie in the ordering. The keys and ``piece`` must be non-null, and ``piece`` must be
    non-decreasing in that order. If ``piece`` is omitted, the input must already contain ``CHUNK_COLUMN`` and keeps its
    existing partitioning.
    """

    keys: Sequence[str]
    order: Sequence[str]
    piece: Column | None = None

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Return the input rows with ``CHUNK_COLUMN`` and one additional column per measure.

        The output is partitioned by keys and chunk, so grouping by both needs no further shuffle.
        """
        chunk_key = [*self.keys, CHUNK_COLUMN]
        row_window = Window.partitionBy(*chunk_key).orderBy(*self.order)
        value_columns = {
            f"_value_{name}": measure.value for name, measure in measures.items()
        }

        # A non-nullable chunk column stops the join from adding a null filter to only one consumer of the shared exchange.
        chunked = (
            df
            if self.piece is None
            else df.withColumn(CHUNK_COLUMN, fill_null(self.piece, 0)).repartition(
                *chunk_key
            )
        )
        shuffled = force_exchange_reuse(chunked, chunk_key)
        numbered = shuffled.withColumn(
            _POSITION_COLUMN, row_number().over(row_window)
        ).withColumns(value_columns)
        within_chunk = numbered.withColumns(
            {
                f"_within_{name}": measure.within(f"_value_{name}", row_window)
                for name, measure in measures.items()
            }
        )
        needs_positions = len(self.order) > 1 or any(
            measure.counts_rows for measure in measures.values()
        )
        inherited = self._inherited(
            numbered,
            col(_POSITION_COLUMN if needs_positions else self.order[0]),
            measures,
        )
        results = {
            name: measure.combine(f"_within_{name}", f"_inherited_{name}")
            for name, measure in measures.items()
        }
        return within_chunk.join(inherited, chunk_key).select(
            *chunked.columns, *aliased_columns(**results)
        )

    def _inherited(
        self, df: DataFrame, order: Column, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        chunk_window = Window.partitionBy(*self.keys).orderBy(CHUNK_COLUMN)
        summaries = df.groupBy(*self.keys, CHUNK_COLUMN).agg(
            count("*").alias("_size"),
            *(
                measure.summary(f"_value_{name}", order).alias(f"_summary_{name}")
                for name, measure in measures.items()
            ),
        )
        return summaries.withColumn(
            _OFFSET_COLUMN, F.sum("_size").over(chunk_window) - col("_size")
        ).select(
            *self.keys,
            CHUNK_COLUMN,
            *(
                measure.inherited(f"_summary_{name}", chunk_window).alias(
                    f"_inherited_{name}"
                )
                for name, measure in measures.items()
            ),
        )


def force_exchange_reuse(shuffled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Block column pruning so that two consumers reuse one shuffle exchange instead of each getting their own."""
    non_key_columns = [name for name in shuffled.columns if name not in keys]
    return shuffled.select(*keys, inline(array(struct(*non_key_columns))))
