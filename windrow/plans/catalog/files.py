"""File catalog, latest-file, storage usage and retention jobs for the mirrors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from windrow.config import settings
from windrow.functions.cycles import valid_time
from windrow.operators import catalog
from windrow.sources.stores import store
from windrow.sources.tables import FILE_LISTING
from windrow.workspace import resolve_output_root


def catalog_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the source, time, forecast hour, band and station from every listed file name.

    Writes ``catalog`` in one pass: parsed files under ``well_formed=true``, partitioned by source and date, and all
    other paths under ``well_formed=false``.
    """
    table_path = f"{resolve_output_root(spark, output_dir, 'catalog_parse')}/catalog"
    entries = catalog.describe(
        FILE_LISTING.read(spark, data_dir).select("bucket", "path").distinct()
    ).select(
        *("bucket", "path", "well_formed", "source", "feed", "data_ts", "fhr"),
        *(
            valid_time("data_ts").alias("valid_ts"),
            "product",
            "band",
            "scan_end_ts",
            "version",
        ),
        to_date("data_ts").alias("date"),
    )
    return store(
        entries, table_path, ["well_formed", "source", "date"], ["path", "bucket"]
    ).drop("date")


def radar_latest_files(
    spark: SparkSession, data_dir: str, *, per_station: int = 1
) -> DataFrame:
    """Select the latest ``per_station`` volume files (one by default) for each radar and day."""
    return catalog.get_latest_radar_files(
        FILE_LISTING.read(spark, data_dir), per_station
    )


def satellite_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest satellite file per hour, band and product, with the band name and the latest scan."""
    return catalog.get_latest_satellite_files(FILE_LISTING.read(spark, data_dir))


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per bucket, storage type and source, and flag temporary storage above 100 GiB."""
    return catalog.compute_storage_totals(FILE_LISTING.read(spark, data_dir))


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retention_file: str | None = None,
) -> DataFrame:
    """List the files of all but each feed's newest cycles, as set in ``retention.toml``. Nothing is deleted.

    Writes the deletion plan as ``retention/verdict=delete`` and the listing that remains as
    ``retention/verdict=keep``.
    """
    table_path = (
        f"{resolve_output_root(spark, output_dir, 'retention_cleanup')}/retention"
    )
    retention_plan = catalog.evaluate_retention(
        FILE_LISTING.read(spark, data_dir), settings.keep_cycles(retention_file)
    )
    expired = store(retention_plan, table_path, ["verdict"]).where("verdict = 'delete'")
    return expired.selectExpr(
        "bucket",
        "path",
        "source",
        "feed",
        "data_ts AS cycle_ts",
        "cycle_rank",
        "size_bytes",
    )
