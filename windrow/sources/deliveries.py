"""Ingestion definitions for the five sources and their layout in the date-partitioned stores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windrow.config.feeds import MODELS
from windrow.operators import grids, satellite
from windrow.sources import station_csv
from windrow.sources.stores import add_dated
from windrow.sources.tables import (
    FORECAST_BLOCKS,
    RADAR_RAYS,
    SATELLITE_TILES,
    STATION_FILES,
    Table,
)

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class IngestSource:
    """Defines how one source is read, decoded and stored.

    ``pick`` selects the source's records from its table, and ``decode`` converts them to the rows to store.
    ``ts``, ``file`` and ``feed`` name the record columns holding the timestamp, file and satellite or radar ID.
    ``identity`` (the deduplication key) and ``chunk_by`` name columns of the stored rows.
    """

    source: str
    table: Table
    ts: str
    file: str
    identity: Sequence[str]
    chunk_by: Sequence[str]
    feed: str | None = None
    pick: Transform = _identity
    decode: Transform = _identity

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the source's records, including duplicates."""
        return self.pick(self.table.read(spark, data_dir))

    def store(self, records_df: DataFrame, root: str) -> None:
        """Append records to the source's stores, preserving existing rows and skipping duplicates."""
        add_dated(
            self.decode(records_df),
            root,
            self.source,
            self.ts,
            self.identity,
            self.chunk_by,
            self.feed,
        )


def _filter_by_model(blocks: DataFrame, name: str) -> DataFrame:
    return blocks.where(col("model") == name)


INGEST_SOURCES = {
    **{
        name: IngestSource(
            name,
            FORECAST_BLOCKS,
            ts="cycle_ts",
            file="fhr",
            identity=FORECAST_BLOCKS.identity,
            chunk_by=grids.CHUNK_KEY,
            pick=partial(_filter_by_model, name=name),
            decode=partial(grids.in_chunks, model=model),
        )
        for name, model in MODELS.items()
    },
    # A tile whose path has no timestamp maps to no store; it is kept in the undated directory with its rejection reason.
    "goes": IngestSource(
        "goes",
        SATELLITE_TILES,
        ts="scan_ts",
        file="path",
        identity=SATELLITE_TILES.identity,
        chunk_by=satellite.CHUNK,
        feed="satellite",
        pick=satellite.pick_images,
        decode=satellite.in_chunks,
    ),
    "nexrad": IngestSource(
        "nexrad",
        RADAR_RAYS,
        ts="scan_ts",
        file="scan_ts",
        identity=RADAR_RAYS.identity,
        chunk_by=["scan_ts"],
        feed="station",
    ),
    "asos": IngestSource(
        "asos",
        STATION_FILES,
        ts="fetched_at",
        file="file_name",
        identity=station_csv.LINE_KEY,
        chunk_by=["station", *station_csv.LINE_KEY],
        decode=station_csv.parse_lines,
    ),
}
