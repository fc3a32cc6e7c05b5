"""Idempotent Parquet writes: reruns create no duplicates and incremental loads preserve existing data.

Only directories created by this library are ever overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    row_number,
    struct,
    to_date,
)

from windrow.functions.columns import all_of
from windrow.functions.store_paths import (
    STORE_LEVELS,
    folder_name,
    folder_name_of,
    store_levels,
)
from windrow.sources import files

COMPRESSION = "zstd"

Repartitioner = Callable[[DataFrame], DataFrame]

# Each partition is salted across at least this many write tasks, unless the data is small enough to coalesce into one.
_WRITERS_PER_PARTITION = 8


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    *,
    keep_other_partitions: bool = False,
) -> None:
    """Rebalance the rows and overwrite the table, or only their partitions if ``keep_other_partitions`` is set."""
    _save(
        rebalance(rows, partition_by, sort_by),
        path,
        partition_by,
        sort_by,
        keep_other_partitions,
    )


def append_table(
    rows: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str]
) -> None:
    """Append rows to a table. The caller must exclude rows that are already stored."""
    _append(rebalance(rows, partition_by, sort_by), path, partition_by, sort_by)


def filter_new_rows(
    rows: DataFrame, path: str, partition_by: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``identity`` key is not in the table, scanning only the matching partitions."""
    if not files.exists(rows.sparkSession, path):
        return rows
    key = struct(*identity)
    existing_keys_df = (
        read_with_schema_of(rows, path)
        .where(_build_partition_filter(rows, partition_by))
        .select(key.alias("_stored"))
    )
    # Force a sort-merge join: keys compress so well that their on-disk size could wrongly trigger a broadcast.
    return rows.join(existing_keys_df.hint("merge"), key == col("_stored"), "left_anti")


def append_new_rows(
    rows: DataFrame, path: str, partition_by: Sequence[str], identity: Sequence[str]
) -> None:
    """Append the rows not yet in the table. Input must be deduplicated. Existing files are unchanged and retries are safe."""
    _append(
        rebalance(
            filter_new_rows(rows, path, partition_by, identity), partition_by, []
        ),
        path,
        partition_by,
        identity,
    )


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table and read it back."""
    write_table(rows, path, partition_by, sort_by)
    return read_with_schema_of(rows, path)


def write_by_date(
    rows: DataFrame, path: str, ts: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table partitioned by the ``date`` of the ``ts`` column and read it back."""
    return store(rows.withColumn("date", to_date(ts)), path, ["date"], sort_by).drop(
        "date"
    )


def write_chunks(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    chunk_by: Sequence[str],
    *,
    keep_other_partitions: bool = False,
) -> None:
    """Like ``write_table``, but range-partitioned so each chunk is contiguous in one file, next to its neighbours.

    Reading one region can then skip all other files and row groups using their statistics. ``chunk_by``
    must define groups of bounded size, such as the spatial tiles of one field.
    """
    _save(
        rows.repartitionByRange(*partition_by, *chunk_by),
        path,
        partition_by,
        chunk_by,
        keep_other_partitions,
    )


def write_without_shuffle(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite a table without a shuffle. Each chunk must already be in a single Spark partition."""
    _save(rows, path, partition_by, sort_by, keep_other_partitions=False)


def write_dated(
    rows: DataFrame,
    root: str,
    source: str,
    ts: str,
    identity: Sequence[str],
    chunk_by: Sequence[str],
) -> None:
    """Like ``add_dated`` for model cycles, but overwrite each cycle's store instead of appending to it."""
    partition_cols = STORE_LEVELS[source]
    chunks_df = _deduplicate_chunks(
        _with_store_partitions(rows, source, ts, None),
        identity,
        [*partition_cols, *chunk_by],
    )
    _save(
        chunks_df,
        f"{root}/{source}",
        partition_cols,
        chunk_by,
        keep_other_partitions=True,
    )


def add_dated(
    rows: DataFrame,
    root: str,
    source: str,
    ts: str,
    identity: Sequence[str],
    chunk_by: Sequence[str],
    feed: str | None = None,
) -> None:
    """Append a batch to a source's date-partitioned stores (see ``resolve_store_path``), skipping duplicate and existing rows.

    ``chunk_by`` must define groups of bounded size and be functionally dependent on ``identity``. A single shuffle by
    chunk then both deduplicates the rows and keeps each chunk contiguous in one file.
    """
    path = f"{root}/{source}"
    partition_cols = STORE_LEVELS[source]
    new_df = filter_new_rows(
        _with_store_partitions(rows, source, ts, feed), path, partition_cols, identity
    )
    _append(
        _deduplicate_chunks(new_df, identity, [*partition_cols, *chunk_by]),
        path,
        partition_cols,
        chunk_by,
    )


def read_model_stores(
    rows: DataFrame, root: str, source: str, ts: Column | None = None
) -> DataFrame:
    """Read all of a model's stores, or only the one for cycle ``ts``, using the schema of ``rows``."""
    partition_values = store_levels(source, ts) if ts is not None else {}
    stored_df = read_with_schema_of(
        rows.withColumns(partition_values), f"{root}/{source}"
    )
    return stored_df.where(
        all_of(col(name) == value for name, value in partition_values.items())
    ).select(*rows.columns)


def resolve_store_path(root: str, store_path: str) -> str:
    """Resolve a logical store path to its Hive-style partition directory under ``root``.

    For example, ``gfs/2024/02/28/06z.zarr`` maps to ``gfs/year=2024/month=02/day=28/store=06z.zarr``.
    """
    source, relative_path = store_path.removesuffix("/").split("/", 1)
    partition_cols = STORE_LEVELS[source]
    partition_values = map(
        folder_name_of, relative_path.split("/", len(partition_cols) - 1)
    )
    return "/".join(
        [
            root,
            source,
            *(
                f"{name}={value}"
                for name, value in zip(partition_cols, partition_values)
            ),
        ]
    )


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read a table using the schema of ``rows``. This also works for empty tables."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a placeholder for a table that has not been written yet. The optimizer recognizes it as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def merge_into(
    path: str,
    updates: DataFrame,
    partition_by: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    *,
    sort_by: Sequence[str] = (),
    partitions: DataFrame | None = None,
    is_arranged: bool = False,
    spread: Repartitioner | None = None,
) -> None:
    """Upsert ``updates`` into a table, rewriting only the affected partitions.

    ``resolve`` receives the union of those partitions' existing rows and the updates, and returns the rows to keep.
    The updates themselves must already be free of conflicts. ``partitions`` can supply the updates' partition values
    when those are cheaper to compute than the updates. Rows are rebalanced unless ``is_arranged`` is set.
    ``spread`` repartitions rows before they are resolved and before they are published. Use it for tables that
    compress so well that a task would otherwise read more rows than fit in memory.
    """

    def rebalance_if_needed(rows: DataFrame) -> DataFrame:
        return rows if is_arranged else rebalance(rows, partition_by, sort_by)

    _finish_rewrite(updates, path, partition_by, sort_by, spread)
    if not files.exists(updates.sparkSession, path):
        write_without_shuffle(rebalance_if_needed(updates), path, partition_by, sort_by)
        return
    partition_filter = _build_partition_filter(
        updates if partitions is None else partitions, partition_by
    )
    union_df = (
        read_with_schema_of(updates, path).where(partition_filter).unionByName(updates)
    )
    _rewrite_partitions(
        rebalance_if_needed(resolve(spread(union_df) if spread else union_df)),
        path,
        partition_by,
        sort_by,
        spread,
    )


def replace_groups(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    keys_df: DataFrame,
    sort_by: Sequence[str],
    *,
    is_sorted: bool = False,
) -> DataFrame:
    """Replace the table's rows for the groups in ``keys_df`` with ``rows``, without rebalancing, and read them back.

    ``keys_df`` holds the group key columns, such as the source file or scan, and any partition columns derived from
    them. New groups are appended; partitions are rewritten only if some of the groups already exist.
    Dynamic partition overwrite only replaces partitions that receive rows, so an emptied partition keeps one null row.
    Set ``is_sorted`` if the rows are already sorted within each Spark partition, to write new groups without re-sorting.
    """
    sort_cols = () if is_sorted else sort_by
    _finish_rewrite(rows, path, partition_by, sort_by)
    if not files.exists(rows.sparkSession, path):
        write_without_shuffle(rows, path, partition_by, sort_cols)
        return read_with_schema_of(rows, path)
    stale_df = read_groups(rows, path, partition_by, keys_df)
    if stale_df.isEmpty():
        _append(rows, path, partition_by, sort_cols)
    else:
        affected_partitions_df = stale_df.select(*partition_by).union(
            rows.select(*partition_by)
        )
        existing_df = read_with_schema_of(rows, path).where(
            _build_partition_filter(affected_partitions_df, partition_by)
        )
        merged_df = rows.unionByName(
            existing_df.dropna(subset=keys_df.columns).join(
                keys_df, keys_df.columns, "left_anti"
            )
        )
        empty_partitions_df = stale_df.select(*partition_by).subtract(
            merged_df.select(*partition_by)
        )
        _rewrite_partitions(
            merged_df.unionByName(empty_partitions_df, allowMissingColumns=True),
            path,
            partition_by,
            sort_by,
        )
    return read_groups(rows, path, partition_by, keys_df)


def read_groups(
    schema_df: DataFrame, path: str, partition_by: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Read the stored rows for the groups in ``keys_df`` (see ``replace_groups``), with partition pruning."""
    partition_filter = _build_partition_filter(
        keys_df, [name for name in partition_by if name in keys_df.columns]
    )
    return (
        read_with_schema_of(schema_df, path)
        .where(partition_filter)
        .join(keys_df, keys_df.columns, "left_semi")
        .select(*schema_df.columns)
    )


def rebalance(
    rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Rebalance rows for writing, so small partitions produce few files and skewed ones are split across tasks."""
    if not partition_by:
        return rows.hint("rebalance")
    salt_cols = [name for name in sort_by if name not in partition_by][:1]
    salt_cols = salt_cols or [
        name
        for name, dtype in rows.dtypes
        if name not in partition_by and "<" not in dtype
    ]
    salt = pmod(F.hash(*salt_cols), lit(_WRITERS_PER_PARTITION))
    return (
        rows.withColumn("_writer", salt)
        .hint("rebalance", *partition_by, "_writer")
        .drop("_writer")
    )


def _with_store_partitions(
    rows: DataFrame, source: str, ts: str, feed: str | None
) -> DataFrame:
    partition_values = store_levels(source, ts, feed)
    return rows.withColumns(
        {**partition_values, "store": folder_name(feed)}
        if source == "nexrad"
        else partition_values
    )


def _deduplicate_chunks(
    rows: DataFrame, identity: Sequence[str], chunk: Sequence[str]
) -> DataFrame:
    dedup_window = Window.partitionBy(*dict.fromkeys([*chunk, *identity])).orderBy(
        lit(0)
    )
    numbered_df = rows.repartitionByRange(*chunk).withColumn(
        "_copy_no", row_number().over(dedup_window)
    )
    return numbered_df.where("_copy_no = 1").drop("_copy_no")


def _build_partition_filter(rows: DataFrame, partition_by: Sequence[str]) -> Column:
    if not partition_by:
        return lit(True)
    partition_key = concat_ws("/", *partition_by)
    return partition_key.isin(rows.agg(collect_set(partition_key)).first()[0])


def _rewrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    spread: Repartitioner | None = None,
) -> None:
    """Overwrite the partitions present in ``rows``, even if ``rows`` was read from those partitions.

    The rows are written to a sibling staging directory before any partition is overwritten. If a run fails during the
    overwrite, the next run first completes it from the staged copy, so no data is lost.
    """
    write_without_shuffle(rows, f"{path}_staged", partition_by)
    files.write_record(rows.sparkSession, f"{path}/_MERGE", {"is_published": False})
    _finish_rewrite(rows, path, partition_by, sort_by, spread)


def _finish_rewrite(
    schema_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    spread: Repartitioner | None = None,
) -> None:
    spark = schema_df.sparkSession
    marker_path = f"{path}/_MERGE"
    if (
        files.exists(spark, marker_path)
        and not files.read_record(spark, marker_path)["is_published"]
    ):
        staged_df = read_with_schema_of(schema_df, f"{path}_staged")
        _save(
            spread(staged_df) if spread else staged_df,
            path,
            partition_by,
            sort_by,
            keep_other_partitions=True,
        )
        files.write_record(spark, marker_path, {"is_published": True})


def _append(
    rows: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str]
) -> None:
    files.claim_output_path(rows.sparkSession, path)
    sorted_df = rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
    sorted_df.write.parquet(
        path, mode="append", partitionBy=list(partition_by), compression=COMPRESSION
    )


def _save(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    keep_other_partitions: bool,
) -> None:
    files.claim_output_path(rows.sparkSession, path)
    sorted_df = rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
    (
        sorted_df.write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .parquet(path, partitionBy=list(partition_by), compression=COMPRESSION)
    )
