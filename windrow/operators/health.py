"""Feed health monitoring based on the log of ingestion attempts. Attempts are ordered by timestamp, then event ID.

Each key's attempts are split into time chunks of ``piece_seconds``, and each chunk is processed in one task.
The chunk length does not affect results; reduce it for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    format_string,
    greatest,
    isnull,
    lit,
    max_by,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from windrow.config.feeds import STALENESS_THRESHOLD_SECONDS
from windrow.functions.columns import lookup, aliased_columns, fill_null
from windrow.functions.numbers import ratio_or_zero
from windrow.functions.times import (
    HOUR,
    MINUTE,
    time_bucket,
    bucket_to_timestamp,
    time_bucket_ceil,
    seconds_between,
    format_timestamp,
)
from windrow.operators.runs import every_step
from windrow.operators.series import (
    CHUNK_COLUMN,
    LastNonNull,
    RowsSince,
    RunningSum,
    ChunkedSeries,
)
from windrow.sources.tables import INGEST_EVENTS

FAILURE_STREAK_THRESHOLD = 3
MAX_RECENT_ERRORS = 10
HISTORY_LENGTH = 1000

ORDER_COLUMNS = ("ts", "event_id")
# Attempt columns required to compute a status, in addition to the event ID and key.
ATTEMPT_COLUMNS = ("ts", "success", "latency_seconds", "error")
# Per-key state that ``update_status`` updates incrementally. The last two columns identify its latest attempt.
STATUS_SCHEMA = (
    "last_success timestamp_ntz, last_failure timestamp_ntz, consecutive_failures bigint, total_ingestions bigint, "
    "total_successes bigint, total_failures bigint, avg_latency_seconds double, recent_errors array<string>, "
    "ts timestamp_ntz, event_id bigint"
)

# Alert and warning message templates. Notification rules match on this text.
STREAK_ALERT = (
    "ALERT: %s has failed %d consecutive times. Last error: %s. Last success: %s."
)
NO_DATA_WARNING = "WARNING: No data received for %s"
NO_SUCCESS_WARNING = "WARNING: No successful ingestion for %s"
MISSING_WARNING = (
    "WARNING: %s data is missing. Last successful ingestion: %s (%.1f minutes ago)"
)


def build_status_history(events: DataFrame, piece_seconds: int = HOUR) -> DataFrame:
    """Return each attempt with its source's running counts, failure streak and mean latency, including that attempt."""
    running_totals = _build_attempt_series(["source"], piece_seconds).scan(
        INGEST_EVENTS.once(events, "source", "ts", "success", "latency_seconds"),
        total_ingestions=RunningSum(lit(1)),
        total_successes=RunningSum(col("success").cast("int")),
        consecutive_failures=RowsSince("success"),
        latency=RunningSum(_value_if_success("latency_seconds")),
        last_success=LastNonNull(_value_if_success("ts")),
    )
    return running_totals.select(
        "event_id",
        "source",
        "ts",
        "total_ingestions",
        "total_successes",
        "consecutive_failures",
        ratio_or_zero("latency", "total_successes").alias("avg_latency_seconds"),
        "last_success",
    )


def build_failure_alerts(
    attempts: DataFrame,
    keys: Sequence[str],
    threshold: int = FAILURE_STREAK_THRESHOLD,
    status: DataFrame | None = None,
    piece_seconds: int = HOUR,
) -> DataFrame:
    """Return an alert for each attempt at which its key has at least ``threshold`` consecutive failures.

    ``attempts`` must be deduplicated. If a previous ``status`` is given, failure streaks continue from it.
    """
    streaks = _build_attempt_series(keys, piece_seconds).scan(
        attempts.select(*keys, *ORDER_COLUMNS, "success", "error"),
        consecutive_failures=RowsSince("success"),
        last_error=LastNonNull(_reported_error()),
        last_success=LastNonNull(_value_if_success("ts")),
    )
    streak = col("consecutive_failures")
    if status is not None:
        previous_status = status.select(
            *keys, struct(streak, "recent_errors", "last_success").alias("earlier")
        )
        previous_streak = when(
            isnull("last_success"), col("earlier.consecutive_failures")
        )
        streaks = streaks.join(previous_status, list(keys), "left").withColumns(
            {
                "consecutive_failures": streak + fill_null(previous_streak, 0),
                "last_error": coalesce(
                    "last_error", try_element_at("earlier.recent_errors", lit(-1))
                ),
                "last_success": coalesce("last_success", "earlier.last_success"),
            }
        )
    last_error = fill_null("last_error", "Unknown")
    last_success = fill_null(format_timestamp("last_success"), "Never")
    return streaks.where(streak >= threshold).select(
        "event_id",
        *keys,
        "ts",
        streak,
        *aliased_columns(newly_firing=streak == threshold, last_error=last_error),
        "last_success",
        format_string(STREAK_ALERT, "source", streak, last_error, last_success).alias(
            "message"
        ),
    )


def get_latest_status(statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest status for each key, defined as the one with the highest ``total_ingestions``."""
    latest = statuses.groupBy(*keys).agg(
        max_by(struct(*statuses.columns), "total_ingestions").alias("status")
    )
    return latest.select("status.*")


def status_precedes(attempt_col: str) -> Column:
    """Return whether the status is missing or ends before ``attempt_col``, a struct of ``ORDER_COLUMNS``.

    Streaks are order-dependent, so a late-arriving attempt invalidates every status that does not precede it.
    """
    return fill_null(struct(*ORDER_COLUMNS) < col(attempt_col), True)


def filter_new_attempts(
    status: DataFrame, attempts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the attempts after their key's high-water mark. ``status`` must already include all earlier attempts."""
    high_water_marks = status.select(*keys, struct(*ORDER_COLUMNS).alias("_covered"))
    is_new = isnull("_covered") | (struct(*ORDER_COLUMNS) > col("_covered"))
    return (
        attempts.join(high_water_marks, list(keys), "left")
        .where(is_new)
        .drop("_covered")
    )


def update_status(
    status: DataFrame,
    attempts: DataFrame,
    keys: Sequence[str],
    piece_seconds: int = HOUR,
) -> DataFrame:
    """Merge new, deduplicated attempts into the status, returning the keys and the ``STATUS_SCHEMA`` columns."""
    old_status = status.select(*keys, struct("*").alias("old"))
    new_status = _aggregate_status(attempts, keys, piece_seconds).select(
        *keys, struct("*").alias("new")
    )

    def sum_old_and_new(template: str) -> Column:
        return expr(
            " + ".join(
                f"coalesce({template.format(side)}, 0)" for side in ("old", "new")
            )
        )

    successes = sum_old_and_new("{0}.total_successes")
    continued_streak = when(
        isnull("new.last_success"), sum_old_and_new("{0}.consecutive_failures")
    )
    errors = concat(
        *(coalesce(f"{side}.recent_errors", array()) for side in ("old", "new"))
    )
    return old_status.join(new_status, list(keys), "full").select(
        *keys,
        *aliased_columns(
            last_success=greatest("old.last_success", "new.last_success"),
            last_failure=greatest("old.last_failure", "new.last_failure"),
            consecutive_failures=coalesce(continued_streak, "new.consecutive_failures"),
            total_ingestions=sum_old_and_new("{0}.total_ingestions"),
            total_successes=successes,
            total_failures=sum_old_and_new("{0}.total_failures"),
            avg_latency_seconds=ratio_or_zero(
                sum_old_and_new("{0}.avg_latency_seconds * {0}.total_successes"),
                successes,
            ),
            recent_errors=reverse(F.slice(reverse(errors), 1, MAX_RECENT_ERRORS)),
            **{name: coalesce(f"new.{name}", f"old.{name}") for name in ORDER_COLUMNS},
        ),
    )


def check_missing_data(events: DataFrame) -> DataFrame:
    """Check each source's data freshness at every hour boundary in the time range of the events."""
    hourly = events.groupBy("source", time_bucket_ceil("ts", HOUR).alias("hour")).agg(
        *aliased_columns(
            event_ts=F.max("ts"), success_ts=F.max(_value_if_success("ts"))
        )
    )
    time_range = events.agg(*aliased_columns(first_ts=F.min("ts"), last_ts=F.max("ts")))
    hours = every_step(
        time_range,
        time_bucket("first_ts", HOUR),
        time_bucket("last_ts", HOUR) + 1,
        "hour",
    )
    checks = hours.select(
        "hour", explode(lit(list(STALENESS_THRESHOLD_SECONDS))).alias("source")
    )
    running_window = Window.partitionBy("source").orderBy("hour")
    last_seen = checks.join(hourly, ["source", "hour"], "left").select(
        "source",
        *aliased_columns(
            check_ts=bucket_to_timestamp("hour", HOUR),
            last_event=F.max("event_ts").over(running_window),
            last_success=F.max("success_ts").over(running_window),
        ),
    )
    staleness_seconds = seconds_between("last_success", "check_ts")
    status = (
        when(isnull("last_event"), "no_data")
        .when(isnull("last_success"), "no_success")
        .when(
            staleness_seconds > lookup("source", STALENESS_THRESHOLD_SECONDS), "missing"
        )
        .otherwise("ok")
    )
    return last_seen.select(
        "source",
        "check_ts",
        "last_success",
        *aliased_columns(minutes_since=staleness_seconds / MINUTE, status=status),
    )


def build_missing_data_warnings(checks: DataFrame) -> DataFrame:
    """Return the failed checks from ``check_missing_data``, each with its warning message."""
    messages = {
        "no_data": format_string(NO_DATA_WARNING, "source"),
        "no_success": format_string(NO_SUCCESS_WARNING, "source"),
        "missing": format_string(
            MISSING_WARNING, "source", format_timestamp("last_success"), "minutes_since"
        ),
    }
    failed_checks = checks.where(col("status").isin(*messages))
    return failed_checks.select(
        "source", "check_ts", "status", lookup("status", messages).alias("message")
    )


def get_recent_history(events: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return the latest ``length`` attempts across all sources, ranked by ``recency`` (1 is the most recent).

    Only timestamps and IDs are sorted. Detail columns, including long error messages, are joined to the top rows.
    """
    latest_events = (
        INGEST_EVENTS.once(events, "ts")
        .orderBy(*map(desc, ORDER_COLUMNS))
        .limit(length)
    )
    sorted_events = latest_events.agg(
        sort_array(collect_list(struct(*ORDER_COLUMNS)), asc=False).alias("newest")
    )
    ranks = sorted_events.select(
        posexplode("newest.event_id").alias("position", "event_id")
    )
    detail_cols = ("source", "ts", "success", "latency_seconds", "store_path", "error")
    recency = (col("position") + 1).cast("long")
    return INGEST_EVENTS.once(
        events.join(ranks, "event_id"), recency.alias("recency"), *detail_cols
    )


def _aggregate_status(
    attempts: DataFrame, keys: Sequence[str], piece_seconds: int
) -> DataFrame:
    """Compute the status from these attempts alone, aggregating first per time chunk and then per key."""
    latest_first_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(
        *map(desc, ORDER_COLUMNS)
    )
    error = _reported_error()
    is_recent_error = error.isNotNull() & (
        count(error).over(latest_first_window) <= MAX_RECENT_ERRORS
    )
    flagged_attempts = attempts.withColumn(
        CHUNK_COLUMN, _build_attempt_series(keys, piece_seconds).piece
    ).withColumns(
        {
            "in_streak": count_if("success").over(latest_first_window) == 0,
            "recent_error": when(is_recent_error, struct(*ORDER_COLUMNS, "error")),
        }
    )
    chunk_stats = flagged_attempts.groupBy(*keys, CHUNK_COLUMN).agg(
        *aliased_columns(
            last_success=F.max(_value_if_success("ts")),
            last_failure=F.max(when(~col("success"), col("ts"))),
            streak=count_if("in_streak"),
            attempts=count("*"),
            successes=count_if("success"),
            latency=F.sum(_value_if_success("latency_seconds")),
            errors=collect_list("recent_error"),
            newest=F.max(struct(*ORDER_COLUMNS)),
        )
    )
    later_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(CHUNK_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    masked_stats = chunk_stats.withColumns(
        {
            "streak": when(
                fill_null(F.sum("successes").over(later_chunks_window), 0) == 0,
                col("streak"),
            ),
            "errors": when(
                fill_null(F.sum(size("errors")).over(later_chunks_window), 0)
                < MAX_RECENT_ERRORS,
                col("errors"),
            ),
        }
    )
    return masked_stats.groupBy(*keys).agg(
        *aliased_columns(
            last_success=F.max("last_success"),
            last_failure=F.max("last_failure"),
            consecutive_failures=F.sum("streak"),
            total_ingestions=F.sum("attempts"),
            total_successes=F.sum("successes"),
            total_failures=F.sum("attempts") - F.sum("successes"),
            avg_latency_seconds=ratio_or_zero(F.sum("latency"), F.sum("successes")),
            recent_errors=sort_array(flatten(collect_list("errors")))["error"],
            **{name: F.max("newest")[name] for name in ORDER_COLUMNS},
        )
    )


def _build_attempt_series(keys: Sequence[str], piece_seconds: int) -> ChunkedSeries:
    return ChunkedSeries(keys, ORDER_COLUMNS, time_bucket("ts", piece_seconds))


def _value_if_success(name: str) -> Column:
    return when(col("success"), col(name))


def _reported_error() -> Column:
    """Return a failed attempt's error message, or null if the attempt succeeded or the message is empty."""
    return expr("CASE WHEN NOT success AND error != '' THEN error END")
