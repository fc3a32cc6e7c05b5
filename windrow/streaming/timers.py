"""Stateful jobs that keep a small state per key in Spark's state store, and use timers to act on inactive keys.

Timers follow the maximum event time of the whole stream, so a replay produces the same notifications as the live run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    timestamp_millis,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from windrow.config.feeds import EXPECTED_INTERVAL_MINUTES
from windrow.functions.columns import lookup, aliased_columns, fill_null
from windrow.functions.numbers import clamp
from windrow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    from_unix_micros,
    time_bucket,
    unix_micros,
)
from windrow.sources import files
from windrow.sources.tables import INGEST_EVENTS, STATION_FILES
from windrow.streaming import timer_kernels
from windrow.streaming.inbox import BATCH_BYTES
from windrow.streaming.notices import NotificationJob
from windrow.workspace import resolve_output_root

cloudpickle.register_pickle_by_value(timer_kernels)

MUTE_HOURS = 24
# Enough shards to balance the state partitions, and to pass only a small part of a partition to Python at a time.
SHARDS_PER_PARTITION = 32
# Upper bound of the clock in microseconds since the Unix epoch, which falls in the year 2255.
_MAX_CLOCK_MICROS = 9 * 10**15


def stream_feed_escalations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
    grace_seconds: int = 0,
) -> DataFrame:
    """Escalate each stale feed from warning to critical over time, and emit a notification when it recovers.

    A feed's wait starts at its first attempt and resets on each success. It reaches warning after two expected
    intervals and critical after four. Timers are delayed by ``grace_seconds`` to allow for late-arriving successes.
    """
    root = resolve_output_root(spark, output_dir, "stream_feed_escalations")
    return FeedEscalations(spark, root, state_partitions, grace_seconds).replay(
        data_dir, batch_bytes
    )


def stream_file_announcements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
    mute_hours: float = MUTE_HOURS,
) -> DataFrame:
    """Announce station files on arrival, muting refetches for ``mute_hours`` and then evicting the file's state."""
    root = resolve_output_root(spark, output_dir, "stream_file_announcements")
    return FileAnnouncements(
        spark, root, state_partitions, mute_hours=mute_hours
    ).replay(data_dir, batch_bytes)


def apply_with_timers(
    events: DataFrame,
    clock: DataFrame,
    keys: Sequence[str],
    update_func: Callable,
    output_schema: str,
    state_schema: str,
) -> DataFrame:
    """Run ``update_func`` via ``applyInPandasWithState``, with timers driven by a ``build_microsecond_clock`` stream.

    The events have no event-time column of their own, so Spark drops none as late: ``update_func`` handles late data.
    """
    grouped = clock.unionByName(events, allowMissingColumns=True).groupBy(*keys)
    return grouped.applyInPandasWithState(
        update_func,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def build_microsecond_clock(
    stream: DataFrame, ts: str, grace_seconds: int
) -> DataFrame:
    """Build an empty stream whose watermark is the maximum ``ts`` minus the grace period, in epoch microseconds.

    Spark stores watermarks and timers in whole milliseconds, which is too coarse for strict timestamp comparisons. This
    clock therefore encodes each microsecond as a millisecond.
    """
    ticks = stream.select(
        timestamp_millis(clamp(unix_micros(ts), 0, _MAX_CLOCK_MICROS)).alias("clock")
    )
    # This filter drops every row. It references the event-time column, so Spark does not push it below the watermark.
    return ticks.withWatermark(
        "clock", f"{grace_seconds * MICROS_PER_SECOND} milliseconds"
    ).where(unix_millis("clock") < 0)


class FeedEscalations(NotificationJob):
    """Tracks when each feed's wait started and how many notifications it has emitted. A timer triggers the next one.

    A late success that predates an emitted notification is ignored, because notifications cannot be retracted.
    """

    source = INGEST_EVENTS
    ordered_by = "ts"
    schema = "source string, feed string, changed_at timestamp_ntz, state string, waiting_since timestamp_ntz"
    notice_ts = "changed_at"

    def prepare(self, stream: DataFrame) -> DataFrame:
        intervals = {
            source: minutes * MINUTE
            for source, minutes in EXPECTED_INTERVAL_MINUTES.items()
        }
        attempts = stream.where(col("source").isin(*intervals)).select(
            "source",
            "success",
            *aliased_columns(
                feed=fill_null("feed", ""),
                time=unix_micros("ts"),
                slot=time_bucket("ts", lookup("source", intervals)),
            ),
        )
        # Pre-aggregate before the shuffle, so a high-volume feed sends only a few rows to the task holding its state.
        time_ranges = attempts.mapInArrow(timer_kernels.condense, timer_kernels.SPELLS)
        notifications = apply_with_timers(
            time_ranges,
            build_microsecond_clock(stream, "ts", self.grace_seconds),
            ["source", "feed"],
            partial(
                timer_kernels.escalate,
                {
                    source: seconds * MICROS_PER_SECOND
                    for source, seconds in intervals.items()
                },
            ),
            "source string, feed string, changed_at bigint, state string, waiting_since bigint",
            "since bigint, n_notices int",
        )
        return notifications.withColumns(
            {name: from_unix_micros(name) for name in ("changed_at", "waiting_since")}
        )


class FileAnnouncements(NotificationJob):
    """Tracks when each file name was last announced. A timer evicts the entry once its mute period expires.

    Spark builds pandas DataFrames for every key and timer, which costs far more than processing a file's few fetches.
    File names are therefore hashed into shards, and the shard is the grouping key.

    Spark's ``dropDuplicatesWithinWatermark`` keeps an arbitrary fetch from a batch and suppresses duplicates for as
    long as the watermark lags, so its result depends on batch boundaries. This job's result does not. A fetch older
    than the watermark, such as a replayed one, may belong to a file whose state was already evicted, so it is listed
    in ``overdue`` instead of being announced.
    """

    source = STATION_FILES
    ordered_by = "fetched_at"
    schema = "file_id bigint, file_name string, fetched_at timestamp_ntz, size_bytes bigint, is_overdue boolean"
    notice_ts = "fetched_at"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        state_partitions: int | None = None,
        grace_seconds: int | None = None,
        mute_hours: float = MUTE_HOURS,
    ):
        super().__init__(spark, root, state_partitions, grace_seconds)
        self.mute_micros = round(mute_hours * HOUR * MICROS_PER_SECOND)

    def prepare(self, stream: DataFrame) -> DataFrame:
        fetch_columns = aliased_columns(
            fetched_at=unix_micros("fetched_at"),
            size_bytes=octet_length("content").cast("long"),
        )
        shard = pmod(xxhash64("file_name"), lit(self._n_shards())).alias("shard")
        announcements = apply_with_timers(
            stream.select("file_id", "file_name", *fetch_columns, shard),
            build_microsecond_clock(stream, "fetched_at", self.grace_seconds),
            ["shard"],
            partial(timer_kernels.announce, self.mute_micros),
            self.schema.replace("timestamp_ntz", "bigint"),
            "file_names array<string>, announced_at array<bigint>",
        )
        return announcements.withColumn("fetched_at", from_unix_micros("fetched_at"))

    def result(self) -> DataFrame:
        return super().result().where("NOT is_overdue").drop("is_overdue")

    def overdue(self) -> DataFrame:
        """Return the fetches that arrived after the watermark had passed their event time."""
        return super().result().where("is_overdue").drop("is_overdue")

    def _n_shards(self) -> int:
        """Return the shard count, which is derived from the state partition count and likewise fixed on first start."""
        metadata_path = f"{self.root}/checkpoint/shards.json"
        if not files.exists(self.spark, metadata_path):
            n_partitions = self.state_partitions or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            files.write_record(
                self.spark,
                metadata_path,
                {"n_shards": SHARDS_PER_PARTITION * n_partitions},
            )
        return files.read_record(self.spark, metadata_path)["n_shards"]
