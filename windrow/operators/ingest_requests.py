"""Resolve ingestion requests against the files available on the mirrors.

Files are aggregated by join key before the join, so a key shared by many requests causes no fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    when,
)

from windrow.config.feeds import DEFAULT_FEEDS, MODELS, SOURCE_NAMES
from windrow.functions import cycles
from windrow.functions.columns import ColumnOrName, lookup, aliased_columns, fill_null
from windrow.functions.feed_paths import station_id
from windrow.functions.store_paths import store_path
from windrow.functions.times import DAY, HOUR, time_bucket
from windrow.operators import catalog

STATION_SOURCES = ("nexrad", "asos")
NO_FILES_ERROR = "No files downloaded"
_FETCH_KEY = ["bucket", "source", "feed", "slot"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate and normalize the ingestion requests.

    Adds the requested feed (``asked``), the normalized ``feed``, the time bucket (``slot``) and any validation
    error (``refusal``).
    """
    source = col("source")
    is_known_source = fill_null(source.isin(*SOURCE_NAMES), False)
    validation_error = when(
        ~is_known_source, concat(lit("Unknown source: "), fill_null(source, "None"))
    )
    requested_feed = coalesce(
        nullif(get("feeds", 0), lit("")), lookup(source, DEFAULT_FEEDS)
    )
    validated = _filter_ingest_requests(requests).withColumns(
        {"refusal": validation_error, "asked": requested_feed}
    )

    feed_by_source = {
        "goes": col("asked"),
        **dict.fromkeys(STATION_SOURCES, station_id("asked")),
    }
    return validated.withColumns(
        {"feed": lookup(source, feed_by_source, ""), "slot": slot("ts")}
    )


def resolve_runs(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Return one row per ingestion request with its store path, input ``files``, success flag and any error."""
    store_paths = {name: store_path(name, "ts", "asked") for name in SOURCE_NAMES}
    parsed_requests = parse_requests(requests).withColumn(
        "store_path", lookup("source", store_paths, "")
    )
    paths = sort_array(collect_set("path"))
    available_files = (
        _get_fetchable_files(listing, SOURCE_NAMES)
        .groupBy(*_FETCH_KEY)
        .agg(paths.alias("files"))
    )

    error = coalesce("refusal", when(isnull("files"), NO_FILES_ERROR))
    files = coalesce("files", array())
    return parsed_requests.join(available_files, _FETCH_KEY, "left").select(
        "request_id",
        "source",
        "store_path",
        *aliased_columns(
            n_files=size(files).cast("long"),
            success=isnotnull("files"),
            error=error,
            files=files,
        ),
    )


def resolve_station_outcomes(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Return one outcome for each distinct station in each request for station or radar data."""
    requested_stations = (
        _filter_ingest_requests(requests)
        .where(col("source").isin(*STATION_SOURCES))
        .withColumn("typed", explode("feeds"))
        .where(col("typed") != "")
        .groupBy(
            "request_id",
            "bucket",
            "source",
            *aliased_columns(feed=station_id("typed"), slot=slot("ts")),
        )
        .agg(count("*").alias("n_mentions"))
    )
    available_files = (
        _get_fetchable_files(listing, STATION_SOURCES)
        .distinct()
        .groupBy(*_FETCH_KEY)
        .agg(*aliased_columns(n_files=count("*"), path=F.max("path")))
    )
    return requested_stations.join(available_files, _FETCH_KEY, "left").select(
        "request_id",
        col("feed").alias("station"),
        "source",
        "n_mentions",
        fill_null("n_files", 0).alias("n_files"),
        "path",
        when(isnull("path"), "failed").otherwise("ok").alias("status"),
    )


def get_cycle_availability(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each model request's current cycle, whether it is in the bucket, and when the next is expected."""
    model_requests = (
        _filter_ingest_requests(requests)
        .where(col("source").isin(*MODELS))
        .withColumn("cycle_ts", cycles.current_cycle("source", "ts"))
    )
    available_cycles = (
        catalog.get_model_files(listing.where(col("path").contains("f00")))
        .where("fhr = 0")
        .distinct()
    )
    return model_requests.join(
        available_cycles, ["bucket", "source", "cycle_ts"], "left"
    ).select(
        "request_id",
        "source",
        "cycle_ts",
        *aliased_columns(
            is_available=isnotnull("fhr"),
            next_available_ts=cycles.next_publication_time("source", "ts"),
        ),
    )


def slot(ts: ColumnOrName) -> Column:
    """Return the time bucket that a request fetches: daily for station sources, hourly for all others."""
    return time_bucket(
        ts, when(col("source").isin(*STATION_SOURCES), DAY).otherwise(HOUR)
    )


def _filter_ingest_requests(requests: DataFrame) -> DataFrame:
    return requests.where(col("kind") == "ingest")


def _get_fetchable_files(listing: DataFrame, sources: Sequence[str]) -> DataFrame:
    return (
        catalog.get_source_files(listing, sources)
        .withColumn("slot", slot("data_ts"))
        .select(*_FETCH_KEY, "path")
    )
