"""Jobs that ingest satellite imagery as individual images and multi-band stacks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from windrow.functions.store_paths import store_path
from windrow.functions.times import is_in_time_range
from windrow.operators import grids, satellite
from windrow.operators.satellite import CHUNK, SCAN_KEY
from windrow.sources.deliveries import INGEST_SOURCES
from windrow.sources.stores import (
    append_new_rows,
    merge_into,
    read_with_schema_of,
    replace_groups,
)
from windrow.sources.tables import SATELLITE_TILES
from windrow.workspace import resolve_output_root, run_concurrently


def satellite_image_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Write each satellite file's image in 500 by 500 chunks, and return statistics for every stored chunk.

    Adds scans starting in [``since``, ``until``) to ``goes``, partitioned by satellite and date. Tiles without any
    variable are quarantined in ``goes_rejected``. Earlier batches are kept; the result covers only this batch's files.
    """
    root = resolve_output_root(spark, output_dir, "satellite_image_ingest")
    goes = INGEST_SOURCES["goes"]
    tiles = goes.read(spark, data_dir).where(is_in_time_range("scan_ts", since, until))
    images = satellite.accepted(tiles)
    run_concurrently(
        lambda: goes.store(images, root),
        lambda: _quarantine_rejected(tiles, f"{root}/goes_rejected"),
    )
    stored = read_with_schema_of(goes.decode(images), f"{root}/goes").join(
        tiles.select("path").distinct(), "path", "left_semi"
    )
    keys = [*CHUNK, "satellite", "band", "scan_ts"]
    chunk_stats = grids.compute_matrix_statistics(
        stored.where(is_in_time_range("scan_ts", since, until)),
        keys,
        "pixels",
        "n_pixels",
    )
    path_column = store_path("goes", "scan_ts", "satellite").alias("store_path")
    return chunk_stats.select(
        *keys,
        path_column,
        "n_pixels",
        "n_missing",
        "min_value",
        "max_value",
        "mean_value",
    )


def satellite_band_stack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Stack the single-band files of each scan into one image, and return every pixel's values by band.

    Writes ``stacks``, clustered by scan in single-band chunks of 500 by 500 pixels; ``stack_sources``, listing each
    stack's bands and source files; and ``rejected``, holding tiles without variables. Later batches are merged into
    their date partitions, and the result covers only the scans affected by the current batch.
    """
    root = resolve_output_root(spark, output_dir, "satellite_band_stack")
    tiles = (
        INGEST_SOURCES["goes"]
        .read(spark, data_dir)
        .where(is_in_time_range("scan_ts", since, until))
    )
    bands = satellite.in_chunks(satellite.accepted(tiles)).withColumn(
        "date", to_date("scan_ts")
    )
    partition_columns = ["satellite", "date"]
    chunk_key = ["product", "scan_ts", "band", "chunk_y", "chunk_x"]

    def deduplicate_tiles(tile_versions: DataFrame) -> DataFrame:
        return satellite.get_latest_tiles(
            tile_versions.drop("variable").repartitionByRange(
                *partition_columns, *chunk_key
            )
        )

    merge = partial(merge_into, sort_by=chunk_key, partitions=bands, is_arranged=True)
    run_concurrently(
        lambda: merge(
            f"{root}/stacks",
            deduplicate_tiles(bands),
            partition_columns,
            deduplicate_tiles,
        ),
        lambda: _quarantine_rejected(tiles, f"{root}/rejected"),
    )
    scans = tiles.select(*SCAN_KEY, to_date("scan_ts").alias("date")).distinct()
    stored = read_with_schema_of(deduplicate_tiles(bands), f"{root}/stacks").join(
        scans, scans.columns, "left_semi"
    )
    source_files = stored.select(*scans.columns, "band", "path").distinct()
    replace_groups(
        source_files, f"{root}/stack_sources", ["date"], scans, [*SCAN_KEY, "band"]
    )
    return satellite.stack_bands(stored)


def _quarantine_rejected(tiles: DataFrame, table_path: str) -> None:
    append_new_rows(satellite.rejected(tiles), table_path, [], SATELLITE_TILES.identity)
