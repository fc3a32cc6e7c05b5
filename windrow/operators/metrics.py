"""Operators that evaluate scraped metrics at regular ticks: latest values, increases, instant rates and trends.

A ``tick`` is the index of a 30-second boundary. A window of w ticks ending at tick t covers the interval
(t - w, t]. Each sample is therefore assigned to the first tick at or after its timestamp and to the next
w - 1 ticks, which turns trailing windows into plain aggregations that need no sorting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
)

from windrow.functions.columns import ColumnOrName, column, aliased_columns
from windrow.functions.labels import is_counter
from windrow.functions.numbers import floor_div, is_finite
from windrow.functions.times import (
    HOUR,
    MINUTE,
    bucket_to_timestamp,
    time_bucket_ceil,
    seconds,
    seconds_between,
)
from windrow.operators.overlap import (
    apply_in_overlapping_chunks,
    explode_overlapping_chunks,
)
from windrow.operators.series import Lag, ChunkedSeries
from windrow.sources.tables import METRIC_SAMPLES

TICK_SECONDS = 30
TICKS_PER_MINUTE = MINUTE // TICK_SECONDS
LOOKBACK_MINUTES = 5
LOOKBACK_TICKS = LOOKBACK_MINUTES * TICKS_PER_MINUTE

TARGET_KEY = ("job", "instance")
LABEL_SET_KEY = (*TARGET_KEY, "labels")
SERIES_KEY = ("metric", *LABEL_SET_KEY)

# Operators that need sorted samples split each series into chunks of this many ticks.
TICKS_PER_CHUNK = HOUR // TICK_SECONDS
_BLOCK_TICKS = 10


def tick_to_timestamp(tick: ColumnOrName = "tick") -> Column:
    """Convert a tick index to a timestamp."""
    return bucket_to_timestamp(tick, TICK_SECONDS)


def select_with_tick_timestamp(
    df: DataFrame, keys: Sequence[str], *values: ColumnOrName
) -> DataFrame:
    """Select the keys, the tick's timestamp as ``tick_ts``, and the value columns."""
    return df.select(*keys, tick_to_timestamp().alias("tick_ts"), *values)


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Filter to finite samples and add the first ``tick`` at or after each timestamp. Does not deduplicate."""
    return samples.where(is_finite("value")).withColumn(
        "tick", time_bucket_ceil("ts", TICK_SECONDS)
    )


def explode_over_window(
    df: DataFrame, window_ticks: int | Column = LOOKBACK_TICKS, stride: int = 1
) -> DataFrame:
    """Explode each row to the ticks whose trailing window contains it; ``age`` is the offset from its original tick."""
    first_tick = col("tick")
    exploded_ticks = posexplode(
        sequence(first_tick, first_tick + (window_ticks - 1), lit(stride))
    ).alias("_nth", "_at")
    exploded_df = df.select("*", exploded_ticks).withColumns(
        {"tick": col("_at"), "age": col("_nth") * stride}
    )
    return exploded_df.drop("_nth", "_at")


def aggregate_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    window_ticks: int | str = LOOKBACK_TICKS,
    **aggregates: str,
) -> DataFrame:
    """Evaluate SQL aggregates, such as ``sum(gain)``, per key and tick over each non-empty trailing window.

    ``window_ticks`` is the window length or the name of a column holding it. The result is equivalent to grouping
    the output of ``explode_over_window``, but ten consecutive ticks share a group. Each row therefore needs two or
    three group lookups instead of one per tick, and the wide keys are shuffled a tenth as often.
    """
    slots = range(_BLOCK_TICKS)
    aggregates = {**aggregates, "_rows": "count(*)"}
    exploded_df = df.withColumn(
        "_block",
        explode_overlapping_chunks(
            "tick", _BLOCK_TICKS, expr(f"{window_ticks} - 1"), 0
        ),
    ).selectExpr(
        "*",
        f"tick - _block * {_BLOCK_TICKS} AS _from",
        f"tick - _block * {_BLOCK_TICKS} + {window_ticks} AS _until",
    )
    slot_aggregates = {
        name: ", ".join(
            f"{aggregate} FILTER (WHERE _from <= {slot} AND _until > {slot})"
            for slot in slots
        )
        for name, aggregate in aggregates.items()
    }
    slot_value_exprs = (f"{name}[_slot] AS {name}" for name in slot_aggregates)
    return (
        exploded_df.groupBy(*keys, "_block")
        .agg(
            *(
                expr(f"array({exprs}) AS {name}")
                for name, exprs in slot_aggregates.items()
            )
        )
        .withColumn("_slot", explode(sequence(lit(0), lit(_BLOCK_TICKS - 1))))
        .selectExpr(
            *keys, f"_block * {_BLOCK_TICKS} + _slot AS tick", *slot_value_exprs
        )
        .where("_rows > 0")
        .drop("_rows")
    )


def compute_counter_deltas(samples: DataFrame) -> DataFrame:
    """Compute each counter sample's delta (``gain``) from the previous sample, regardless of the time between them.

    The first sample of each series is dropped. A decrease is treated as a counter reset (``is_reset``), in which
    case the delta is the value itself.
    """
    series = ChunkedSeries(SERIES_KEY, ["ts"], floor_div("tick", TICKS_PER_CHUNK))
    # Duplicates are adjacent once sorted, so a single shuffle serves both ordering and deduplication.
    return (
        series.scan(
            filter_finite_samples(samples), previous=Lag("value"), previous_ts=Lag("ts")
        )
        .where("previous_ts < ts")
        .drop("previous_ts")
        .withColumns(
            {"gain": _counter_delta(), "is_reset": col("value") < col("previous")}
        )
    )


def compute_increases(
    samples: DataFrame, window_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Compute the trailing-window ``increase``, per-second ``rate`` and ``n_resets`` per counter series and tick.

    The increase is the sum of the deltas; it is not extrapolated to the window boundaries.
    """
    aggregates = {"increase": "sum(gain)", "n_resets": "count_if(is_reset)"}
    windowed_df = aggregate_trailing_window(
        compute_counter_deltas(samples),
        SERIES_KEY,
        window_minutes * TICKS_PER_MINUTE,
        **aggregates,
    )
    return windowed_df.withColumn("rate", col("increase") / (window_minutes * MINUTE))


def compute_instant_rates(
    samples: DataFrame, window_ticks: int = LOOKBACK_TICKS
) -> DataFrame:
    """Compute the ``rate`` between the last two samples in the window, per counter series and tick.

    Windows with fewer than two samples are omitted.
    """

    def add_lag_lead_columns(df: DataFrame, chunk_window: WindowSpec) -> DataFrame:
        ordered_window = chunk_window.orderBy("ts")
        return df.withColumns(
            {
                "previous": lag("value").over(ordered_window),
                "previous_ts": lag("ts").over(ordered_window),
                "ends": least(
                    lag("tick").over(ordered_window) + window_ticks,
                    lead("tick").over(ordered_window),
                ),
            }
        )

    deduped_df = filter_finite_samples(METRIC_SAMPLES.once(samples))
    lagged_df = apply_in_overlapping_chunks(
        deduped_df,
        SERIES_KEY,
        "tick",
        add_lag_lead_columns,
        size=TICKS_PER_CHUNK,
        look_back=window_ticks,
        look_ahead=window_ticks,
    )
    rate = _counter_delta() / seconds_between("previous_ts", "ts")
    rates_df = lagged_df.where("previous IS NOT NULL AND ends > tick").withColumn(
        "rate", rate
    )
    return explode_over_window(rates_df, col("ends") - col("tick")).select(
        *SERIES_KEY, "tick", "rate"
    )


def busy_percent(idle_rate: ColumnOrName) -> Column:
    """Convert a CPU idle rate (idle seconds per second) to a utilisation percentage."""
    return 100 - 100 * column(idle_rate)


def predict_linear(
    samples: DataFrame, window_ticks: int, horizon_seconds: int
) -> DataFrame:
    """Predict each gauge series ``horizon_seconds`` past each tick with a least-squares fit over the trailing window.

    Windows with fewer than two samples are omitted. The regression sums are aggregated in two stages, first over
    short spans and then over the spans in the window, so a 120-tick window replicates each row 10 + 12 times
    rather than 120.
    """
    x = seconds_between(tick_to_timestamp(), "ts")
    y = col("value")
    terms_df = filter_finite_samples(METRIC_SAMPLES.once(samples)).select(
        *SERIES_KEY, "tick", *aliased_columns(n=1, x=x, y=y, xx=x * x, xy=x * y)
    )
    span_ticks = max(
        length
        for length in range(1, math.isqrt(window_ticks) + 1)
        if window_ticks % length == 0
    )
    span_sums_df = _merge_regression_sums(explode_over_window(terms_df, span_ticks))
    window_sums_df = _merge_regression_sums(
        explode_over_window(span_sums_df, window_ticks, stride=span_ticks)
    )
    slope = expr("try_divide(xy - x * (y / n), xx - x * (x / n))")
    prediction = expr("y / n") + slope * (horizon_seconds - expr("x / n"))
    return window_sums_df.where("n >= 2").select(
        *SERIES_KEY, "tick", *aliased_columns(n_samples=col("n"), value=prediction)
    )


def get_latest_gauges(samples: DataFrame) -> DataFrame:
    """Return the latest finite sample of each gauge series.

    ``is_stale`` marks samples at least five minutes older than the latest finite sample of any series.
    """
    finite_df = samples.where(is_finite("value"))
    max_ts = finite_df.agg(F.max("ts")).scalar()
    return (
        finite_df.where(~is_counter())
        .groupBy(*SERIES_KEY)
        .agg(*aliased_columns(ts=F.max("ts"), value=max_by("value", "ts")))
        .withColumn(
            "is_stale", col("ts") <= max_ts - seconds(LOOKBACK_MINUTES * MINUTE)
        )
    )


def _counter_delta() -> Column:
    return expr("CASE WHEN value < previous THEN value ELSE value - previous END")


def _merge_regression_sums(exploded_df: DataFrame) -> DataFrame:
    """Merge partial regression sums per series and tick, after shifting the x origin (in seconds) to that tick."""
    return (
        exploded_df.withColumn("shift", col("age") * float(TICK_SECONDS))
        .groupBy(*SERIES_KEY, "tick")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(x - n * shift) AS x"),
            expr("sum(y) AS y"),
            expr("sum(xx - 2 * shift * x + n * shift * shift) AS xx"),
            expr("sum(xy - shift * y) AS xy"),
        )
    )
