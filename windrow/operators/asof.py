"""As-of joins that match each probe row to the latest version of its key at or before the probe's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, collect_list, isnull, struct

from windrow.functions.times import HOUR, time_bucket
from windrow.operators.series import LastNonNull, ChunkedSeries


def join_asof_timestamp(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    probe_ts: str,
    version_ts: str,
) -> DataFrame:
    """Add to each probe the latest ``version_ts`` of its key at or before ``probe_ts``, or null if there is none.

    Assumes few versions per key and hour, as with radar scans. A lookup table with one row per key and hour
    holds that hour's versions and the latest earlier one, however old. Probes only equi-join to this table,
    so they are never sorted by time or paired with every version, no matter how many share a key.
    """
    join_keys = [*keys, "_hour"]
    bucketed_probes = probes.withColumn("_hour", time_bucket(probe_ts, HOUR))
    bucketed_versions = versions.select(
        *keys, time_bucket(version_ts, HOUR).alias("_hour"), version_ts
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_lookup = (
        bucketed_versions.unionByName(
            bucketed_probes.select(*join_keys), allowMissingColumns=True
        )
        .distinct()
        .repartition(*keys)
        .groupBy(*join_keys)
        .agg(collect_list(version_ts).alias("_within"))
        .withColumn("_before", F.max(array_max("_within")).over(preceding_window))
    )
    eligible_versions = F.filter("_within", lambda version: version <= col(probe_ts))
    latest_ts = coalesce(array_max(eligible_versions), "_before")
    return bucketed_probes.join(hourly_lookup, join_keys, "left").select(
        *probes.columns, latest_ts.alias(version_ts)
    )


def join_asof(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    probe_ts: str,
    version_ts: str,
    revision: str,
) -> DataFrame:
    """Add to each probe the non-key columns of its key's latest version at or before ``probe_ts``, however old.

    The highest ``revision`` breaks timestamp ties, and unmatched probes get nulls. Probes and versions are sorted
    together in hourly chunks, so a key with many versions or many probes does not end up in a single task.
    """
    version_struct = struct(*versions.drop(*keys).columns)
    version_rows = versions.select(
        *keys,
        col(version_ts).alias("_at"),
        col(revision).alias("_turn"),
        version_struct.alias("_row"),
    )
    combined = probes.withColumn("_at", col(probe_ts)).unionByName(
        version_rows, allowMissingColumns=True
    )
    series = ChunkedSeries(
        keys, ["_at", "_is_probe", "_turn"], time_bucket("_at", HOUR)
    )
    forward_filled = series.scan(
        combined.withColumn("_is_probe", isnull("_row")), _newest=LastNonNull("_row")
    )
    return forward_filled.where("_is_probe").select(*probes.columns, "_newest.*")
