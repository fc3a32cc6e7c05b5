"""Jobs that ingest forecast cycles and incrementally upsert the latest forecast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_xor,
    col,
    collect_list,
    count,
    hour,
    lit,
    to_date,
    xxhash64,
)

from windrow.config.feeds import GFS, HRRR, ForecastModel
from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.cycles import parse_cycle_time, valid_time
from windrow.functions.store_paths import store_path
from windrow.functions.times import hours, time_literal
from windrow.operators import grids
from windrow.sources import files
from windrow.sources.stores import (
    add_dated,
    append_new_rows,
    append_table,
    merge_into,
    read_model_stores,
    read_with_schema_of,
    filter_new_rows,
    write_dated,
)
from windrow.sources.tables import FORECAST_BLOCKS
from windrow.workspace import materialize, resolve_output_root, run_concurrently


def gfs_cycle_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cycle: str | None = None,
    forecast_hours: Sequence[int] | None = None,
) -> DataFrame:
    """Write GFS cycles in spatial chunks to date-partitioned paths, and return statistics for every stored chunk.

    ``cycle``, such as ``2024-02-28T06:00``, limits the run to one cycle, and ``forecast_hours`` to the given hours.
    A run for one full cycle overwrites it; any other run appends only new blocks, so a cycle can be loaded
    incrementally. Blocks outside the model's schedule are quarantined in ``gfs_rejected``.
    """
    root = resolve_output_root(spark, output_dir, "gfs_cycle_ingest")
    stored, _ = _write_cycles(
        FORECAST_BLOCKS.read(spark, data_dir), root, GFS, cycle, forecast_hours
    )
    chunk_stats = grids.compute_matrix_statistics(
        stored, grids.CHUNK_KEY, "cells", count_as="n_cells"
    )
    metadata_columns = aliased_columns(
        valid_ts=valid_time(), store_path=store_path(GFS.name, "cycle_ts")
    )
    return chunk_stats.select(
        *grids.CHUNK_KEY,
        *metadata_columns,
        "n_cells",
        "n_missing",
        "min_value",
        "max_value",
        "mean_value",
    )


def hrrr_cycle_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cycle: str | None = None,
    forecast_hours: Sequence[int] | None = None,
) -> DataFrame:
    """Write HRRR cycles, and report the processed and missing forecast hours for each.

    Options and reruns work as in ``gfs_cycle_ingest``. Blocks outside the schedule are quarantined in ``hrrr_rejected``.
    """
    root = resolve_output_root(spark, output_dir, "hrrr_cycle_ingest")
    stored, rejected = _write_cycles(
        FORECAST_BLOCKS.read(spark, data_dir), root, HRRR, cycle, forecast_hours
    )
    expected_hours = lit(sorted(forecast_hours or range(HRRR.last_hour + 1)))
    cycle_stats = (
        grids.compute_matrix_statistics(
            stored, ["cycle_ts", "fhr"], "cells", count_as="n_cells"
        )
        .groupBy("cycle_ts", store_path(HRRR.name, "cycle_ts").alias("store_path"))
        .agg(
            *aliased_columns(
                files_processed=count("*"),
                missing_hours=array_except(expected_hours, collect_list("fhr")),
                n_cells=F.sum("n_cells"),
                n_missing=F.sum("n_missing"),
            )
        )
    )
    rejected_counts = rejected.groupBy("cycle_ts").agg(count("*").alias("n_rejected"))
    return cycle_stats.join(rejected_counts, "cycle_ts", "left").withColumn(
        "n_rejected", fill_null("n_rejected", 0)
    )


def forecast_latest_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest surface value for every cell and valid time into the ``latest`` table.

    The ``merged`` log records each merged cycle's block count and checksum, so a run processes only new or changed
    cycles. The backlog is committed first, then the latest cycle; each merge rewrites only the valid-date partitions
    it covers. The newer cycle takes precedence regardless of arrival order, so late and replayed cycles are safe.
    """
    root = resolve_output_root(spark, output_dir, "forecast_latest_upsert")
    table_path = f"{root}/latest"
    merge_log_path = f"{root}/merged"
    cycle_keys = ["model", "cycle_ts"]
    blocks = grids.filter_surface_blocks(FORECAST_BLOCKS.read(spark, data_dir))
    fingerprint_columns = aliased_columns(
        n_blocks=count("*"), checksum=bit_xor(xxhash64(*FORECAST_BLOCKS.identity))
    )
    cycles = (
        blocks.select(*FORECAST_BLOCKS.identity)
        .distinct()
        .groupBy(*cycle_keys)
        .agg(*fingerprint_columns)
    )
    pending_cycles = materialize(
        filter_new_rows(cycles, merge_log_path, [], cycles.columns)
    )
    min_cycle_ts, max_cycle_ts = pending_cycles.agg(
        F.min("cycle_ts"), F.max("cycle_ts")
    ).first()
    if max_cycle_ts:
        pending_blocks = blocks.where(
            col("cycle_ts") >= time_literal(min_cycle_ts)
        ).join(pending_cycles, cycle_keys, "left_semi")
        is_latest = col("cycle_ts") == time_literal(max_cycle_ts)
        backlog = (
            [pending_blocks.where(~is_latest)] if min_cycle_ts < max_cycle_ts else []
        )
        merge = partial(merge_into, is_arranged=True, spread=grids.by_valid_time)
        for batch in (*backlog, pending_blocks.where(is_latest)):
            updates = grids.get_latest_values(batch)
            affected_partitions = grids.with_valid_time(batch)
            # Materialize the updates because repartitioning them with the existing rows reads them more than once.
            updates = (
                materialize(updates) if files.exists(spark, table_path) else updates
            )
            merge(
                table_path,
                updates,
                ["model", "valid_date"],
                grids.freshest,
                partitions=affected_partitions,
            )
        append_table(pending_cycles, merge_log_path, [], cycle_keys)
    if not files.exists(spark, table_path):
        return grids.get_latest_values(blocks).drop("valid_date")
    return read_with_schema_of(
        grids.get_latest_values(blocks.limit(0)), table_path
    ).drop("valid_date")


def _write_cycles(
    blocks: DataFrame,
    root: str,
    model: ForecastModel,
    cycle: str | None,
    forecast_hours: Sequence[int] | None,
) -> tuple[DataFrame, DataFrame]:
    """Write the model's accepted and rejected blocks, and return ``(stored blocks, rejected blocks)``."""
    run_filter = col("model") == model.name
    if forecast_hours:
        run_filter &= col("fhr").isin(*forecast_hours)
    cycle_start = (
        None if cycle is None else time_literal(parse_cycle_time(model, cycle))
    )
    if cycle_start is not None:
        run_filter &= (col("cycle_ts") >= cycle_start) & (
            col("cycle_ts") < cycle_start + hours(1)
        )
    reason = grids.rejection_reason(model)
    accepted = grids.in_chunks(blocks.where(run_filter & reason.isNull()), model)
    rejected = FORECAST_BLOCKS.once(
        blocks.where(run_filter & reason.isNotNull())
    ).withColumns(
        {"reason": reason, "date": to_date("cycle_ts"), "hour": hour("cycle_ts")}
    )
    quarantine_path = f"{root}/{model.name}_rejected"
    write = write_dated if cycle and not forecast_hours else add_dated
    run_concurrently(
        lambda: write(
            accepted,
            root,
            model.name,
            "cycle_ts",
            FORECAST_BLOCKS.identity,
            grids.CHUNK_KEY,
        ),
        lambda: append_new_rows(
            rejected, quarantine_path, ["date", "hour"], FORECAST_BLOCKS.identity
        ),
    )
    return read_model_stores(accepted, root, model.name, cycle_start), rejected
