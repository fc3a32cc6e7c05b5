"""Streaming ingestion of satellite and radar scans."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, isnotnull, lit

from windrow.config.feeds import RADAR_MOMENTS
from windrow.functions.columns import aliased_columns
from windrow.functions.numbers import count_non_missing
from windrow.functions.store_paths import store_path
from windrow.sources.deliveries import INGEST_SOURCES, IngestSource
from windrow.sources.tables import RADAR_RAYS, SATELLITE_TILES
from windrow.streaming.inbox import BATCH_BYTES
from windrow.streaming.jobs import IncrementalAggregationJob
from windrow.workspace import resolve_output_root, run_concurrently


def stream_scan_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest satellite and radar deliveries into date-partitioned stores, and maintain a manifest of stored files.

    A file may be split across any number of deliveries. The stores are ``goes`` and ``nexrad``; each source's part of
    the manifest is stored next to its checkpoint under ``streams``.
    """
    root = resolve_output_root(spark, output_dir, "stream_scan_ingest")
    satellite_manifest, radar_manifest = run_concurrently(
        lambda: SatelliteScanIngestJob(spark, root).replay(data_dir, batch_bytes),
        lambda: RadarScanIngestJob(spark, root).replay(data_dir, batch_bytes),
    )
    return satellite_manifest.unionByName(radar_manifest)


class ScanIngestJob(IncrementalAggregationJob):
    """Writes one source's records to its stores under ``store_root``, and maintains per-file counts in ``manifest``."""

    delivery: ClassVar[IngestSource]
    record_ts = "scan_ts"
    table_name = "manifest"
    schema = (
        "source string, feed string, scan_ts timestamp_ntz, path string, store_path string, "
        "n_records bigint, n_values bigint"
    )
    keys = ("source", "feed", "scan_ts", "path")
    key_ts = "scan_ts"
    merge = {"n_records": F.sum, "n_values": F.sum}

    def __init__(self, spark: SparkSession, store_root: str):
        super().__init__(spark, f"{store_root}/streams/{self.delivery.source}")
        self.store_root = store_root

    @abstractmethod
    def describe(self) -> dict[str, Column]:
        """Return the column expressions for a record's ``path`` and ``n_values``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.delivery.pick(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the data before updating the manifest, so the manifest never references missing data."""
        self.delivery.store(batch, self.store_root)
        source_columns = {
            "source": lit(self.delivery.source),
            "feed": col(self.delivery.feed),
        }
        enriched = batch.where(isnotnull("scan_ts")).withColumns(
            source_columns | self.describe()
        )
        super().apply(
            enriched.select(*dict.fromkeys([*self.identity, *self.keys]), "n_values"),
            batch_id,
        )

    def contributions(self, records: DataFrame) -> DataFrame:
        return records.select("*", *aliased_columns(n_records=1))

    def derived(self) -> dict[str, Column]:
        return {"store_path": store_path(self.delivery.source, "scan_ts", "feed")}


class SatelliteScanIngestJob(ScanIngestJob):
    """Ingests satellite tiles. Files are identified by path, and ``n_values`` counts non-missing pixels."""

    delivery = INGEST_SOURCES["goes"]
    source = SATELLITE_TILES
    identity = SATELLITE_TILES.identity

    def describe(self) -> dict[str, Column]:
        return {"path": col("path"), "n_values": count_non_missing(flatten("pixels"))}


class RadarScanIngestJob(ScanIngestJob):
    """Ingests radar rays. Each volume is one file, and ``n_values`` counts non-missing gates across all moments."""

    delivery = INGEST_SOURCES["nexrad"]
    source = RADAR_RAYS
    identity = RADAR_RAYS.identity

    def describe(self) -> dict[str, Column]:
        return {
            "path": lit(""),
            "n_values": sum(
                count_non_missing(moment.ray_column) for moment in RADAR_MOMENTS
            ),
        }
