"""Jobs that resolve ingestion requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import ingest_requests
from windrow.sources.stores import store
from windrow.sources.tables import FILE_LISTING, SERVICE_REQUESTS
from windrow.workspace import resolve_output_root


def ingest_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each ingestion request to its store path and input files, and report success or the error.

    An unknown source or missing files fail only that request. Writes ``results`` with each request's file list.
    """
    table_path = (
        f"{resolve_output_root(spark, output_dir, 'ingest_run_report')}/results"
    )
    results = ingest_requests.resolve_runs(
        SERVICE_REQUESTS.read(spark, data_dir), FILE_LISTING.read(spark, data_dir)
    )
    return store(results, table_path).drop("files")


def station_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each request's station IDs and report a status per station, so one failure cannot fail the batch."""
    return ingest_requests.resolve_station_outcomes(
        SERVICE_REQUESTS.read(spark, data_dir), FILE_LISTING.read(spark, data_dir)
    )
