"""Jobs that monitor each source's ingestion health and data freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, when

from windrow.functions.times import DAY, HOUR, floor_time, time_literal
from windrow.operators import health
from windrow.sources.snapshots import (
    load_snapshots,
    next_snapshot_number,
    save_snapshot,
)
from windrow.sources.stores import append_new_rows, read_with_schema_of
from windrow.sources.tables import INGEST_EVENTS
from windrow.workspace import resolve_output_root

SNAPSHOT_SCHEMA = f"source string, {health.STATUS_SCHEMA}"
# Number of snapshots to search for one not invalidated by a late attempt. If none is, the source is fully recomputed.
MAX_RECENT_SNAPSHOTS = 200


def ingest_monitor_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    piece_seconds: int = HOUR,
) -> DataFrame:
    """Incrementally update each source's health status, resuming from the latest JSON snapshot in ``status``.

    Attempts are deduplicated and stored in ``attempts``. A late attempt makes its source resume from an older snapshot.
    Completed days are checkpointed before the current day is processed, so a long backfill survives an interruption.
    """
    root = resolve_output_root(spark, output_dir, "ingest_monitor_status")
    snapshot_dir = f"{root}/status"
    events = INGEST_EVENTS.read(spark, data_dir)
    metadata_columns = {
        "date": to_date("ts"),
        "first_snapshot_no": lit(next_snapshot_number(spark, snapshot_dir)),
    }
    incoming_attempts = INGEST_EVENTS.once(
        events, "source", *health.ATTEMPT_COLUMNS
    ).withColumns(metadata_columns)
    append_new_rows(
        incoming_attempts, f"{root}/attempts", ["date"], INGEST_EVENTS.identity
    )
    attempts = read_with_schema_of(incoming_attempts, f"{root}/attempts")

    current_day_start = attempts.agg(floor_time(F.max("ts"), DAY)).first()[0]
    is_current_day = (
        col("ts") >= time_literal(current_day_start) if current_day_start else lit(True)
    )
    status = _get_latest_valid_snapshots(
        load_snapshots(spark, snapshot_dir, SNAPSHOT_SCHEMA, MAX_RECENT_SNAPSHOTS),
        attempts,
    )
    for batch in (attempts.where(~is_current_day), attempts.where(is_current_day)):
        new_attempts = health.filter_new_attempts(status, batch, ["source"])
        save_snapshot(
            health.update_status(status, new_attempts, ["source"], piece_seconds),
            snapshot_dir,
        )
        status = load_snapshots(spark, snapshot_dir, SNAPSHOT_SCHEMA)
    return status.drop("snapshot_no", *health.ORDER_COLUMNS)


def ingest_status_history(
    spark: SparkSession, data_dir: str, *, piece_seconds: int = HOUR
) -> DataFrame:
    """Return each source's running counts, failure streak and mean latency after every attempt."""
    return health.build_status_history(
        INGEST_EVENTS.read(spark, data_dir), piece_seconds
    )


def ingest_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = health.FAILURE_STREAK_THRESHOLD,
    piece_seconds: int = HOUR,
) -> DataFrame:
    """Emit an alert message for every failure once a source reaches ``threshold`` consecutive failures (default 3)."""
    attempts = INGEST_EVENTS.once(
        INGEST_EVENTS.read(spark, data_dir), "source", "ts", "success", "error"
    )
    return health.build_failure_alerts(
        attempts, ["source"], threshold, piece_seconds=piece_seconds
    )


def ingest_missing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for every hour, whether each source delivered data within twice its expected interval."""
    return health.check_missing_data(INGEST_EVENTS.read(spark, data_dir))


def ingest_missing_data_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warning message for every hourly check that found a source's data missing."""
    return health.build_missing_data_warnings(ingest_missing_data(spark, data_dir))


def ingest_recent_history(
    spark: SparkSession, data_dir: str, *, length: int = health.HISTORY_LENGTH
) -> DataFrame:
    """Return the latest ``length`` ingestion attempts (default 1,000) for operators to page through."""
    return health.get_recent_history(INGEST_EVENTS.read(spark, data_dir), length)


def _get_latest_valid_snapshots(snapshots: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each source's latest snapshot that precedes, in event order, all attempts received after it was saved."""
    earliest_per_batch = attempts.groupBy("source", "first_snapshot_no").agg(
        F.min(struct(*health.ORDER_COLUMNS)).alias("earliest")
    )
    earliest_after_snapshot = when(
        col("first_snapshot_no") > col("snapshot_no"), col("earliest")
    )
    by_snapshot = snapshots.join(earliest_per_batch, "source", "left").groupBy(
        *snapshots.columns
    )
    valid_snapshots = by_snapshot.agg(
        F.min(earliest_after_snapshot).alias("earliest")
    ).where(health.status_precedes("earliest"))
    return health.get_latest_status(valid_snapshots.drop("earliest"), ["source"])
