"""On-demand ingestion of requested data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    to_date,
    when,
    xxhash64,
)

from windrow.config import settings
from windrow.functions.columns import any_of, aliased_columns
from windrow.functions.times import is_in_date_range, parse_time, time_literal
from windrow.operators import ingest_requests
from windrow.sources.deliveries import INGEST_SOURCES, IngestSource
from windrow.sources.stores import replace_groups
from windrow.sources.tables import SERVICE_REQUESTS
from windrow.workspace import (
    broadcast_if_small,
    materialize,
    resolve_output_root,
    run_concurrently,
)

_WISH = ["source", "feed", "slot"]
# Maximum number of (feed, day) pairs pushed down as individual predicates; above this, at most one date range is used.
_PUSHED_DAYS = 32
_STATION_AND_DAY = r"(?s)\A(.*?)_([0-9]{8})_"


def requested_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: str | None = None,
    time: str | None = None,
    feed: str | None = None,
    hours_file: str | None = None,
) -> DataFrame:
    """Ingest the requested times, feeds and forecast hours, deduplicating repeated requests.

    Passing ``source`` and ``time`` (and optionally ``feed``) runs that single request instead of the requests table.
    A model's forecast hours come from ``forecast_hours.toml``. Data is added to the date-partitioned stores, and
    ``results`` gets one row per request, with an error if its source is unknown or no data was found. Tables of
    unrequested sources are not read and need not exist.
    """
    root = resolve_output_root(spark, output_dir, "requested_feed_ingest")
    requests = (
        SERVICE_REQUESTS.read(spark, data_dir)
        if source is None
        else _build_request(spark, source, time, feed)
    )
    parsed_requests = ingest_requests.parse_requests(requests)
    requested_slots = materialize(
        parsed_requests.groupBy(*_WISH).agg(
            *aliased_columns(n_requests=count("*"), asked_ts=F.min("ts"))
        )
    )
    ingest = partial(
        _ingest_requested_records,
        spark,
        data_dir,
        root,
        requested_slots,
        settings.forecast_hours(hours_file),
    )
    counts_per_source = run_concurrently(
        *(
            partial(ingest, ingest_source)
            for ingest_source in _get_requested_sources(requested_slots)
        )
    )
    empty_counts = requested_slots.limit(0).selectExpr(
        *_WISH, "asked_ts AS data_ts", "0L AS n_records", "n_requests"
    )
    record_counts = reduce(DataFrame.unionByName, counts_per_source, empty_counts)

    matched_slots = record_counts.select(*_WISH, lit(True).alias("is_found")).distinct()
    error = coalesce(
        "refusal", when(isnull("is_found"), ingest_requests.NO_FILES_ERROR)
    )
    result_columns = aliased_columns(
        success=error.isNull(), error=error, date=to_date("ts")
    )
    results = parsed_requests.join(matched_slots, _WISH, "left").select(
        "request_id", "source", "feed", "ts", *result_columns
    )
    replace_groups(
        results,
        f"{root}/results",
        ["date"],
        results.select("date", "request_id"),
        ["request_id"],
    )
    return record_counts.drop("slot")


def _build_request(
    spark: SparkSession, source: str, time: str | None, feed: str | None
) -> DataFrame:
    if time is None:
        raise ValueError("A request for one source needs a time.")
    feeds = array(lit(feed).cast("string"))
    request = spark.range(1).select(
        *aliased_columns(
            ts=time_literal(datetime.fromisoformat(time)), source=source, feeds=feeds
        )
    )
    return request.withColumns(
        {"request_id": xxhash64(*request.columns), "kind": lit("ingest")}
    )


def _get_requested_sources(wishes: DataFrame) -> list[IngestSource]:
    supported_requests = wishes.where(
        col("source").isin(
            [ingest_source.source for ingest_source in INGEST_SOURCES.values()]
        )
    )
    source_names = supported_requests.agg(collect_set("source")).first()[0]
    return [
        ingest_source
        for ingest_source in INGEST_SOURCES.values()
        if ingest_source.source in source_names
    ]


def _ingest_requested_records(
    spark: SparkSession,
    data_dir: str,
    root: str,
    wishes: DataFrame,
    hours: Mapping[str, Sequence[int]],
    delivery: IngestSource,
) -> DataFrame:
    """Write one source's requested records, and return their counts per feed and time."""
    wishes = wishes.where(col("source") == delivery.source)
    records = delivery.pick(
        delivery.table.read(spark, data_dir).where(
            _build_pushdown_filter(delivery, wishes)
        )
    )
    if delivery.source in hours:
        records = records.where(col("fhr").isin(*hours[delivery.source]))
    feed = col(delivery.feed) if delivery.feed else lit("")
    data_ts = col(delivery.ts)
    if delivery.source == "asos":
        feed, day = (
            regexp_extract("file_name", _STATION_AND_DAY, group) for group in (1, 2)
        )
        data_ts = parse_time(day, "yyyyMMdd")
    keyed_records = records.withColumns(
        {"source": lit(delivery.source), "feed": feed, "data_ts": data_ts}
    )
    matched_records = materialize(
        keyed_records.withColumn("slot", ingest_requests.slot("data_ts")).join(
            broadcast_if_small(wishes), _WISH
        )
    )
    delivery.store(matched_records.select(*records.columns), root)
    grouped = delivery.table.once(
        matched_records, *_WISH, "data_ts", "n_requests"
    ).groupBy(*_WISH, "data_ts")
    return grouped.agg(
        *aliased_columns(n_records=count("*"), n_requests=F.max("n_requests"))
    )


def _build_pushdown_filter(delivery: IngestSource, wishes: DataFrame) -> Column:
    """Build a predicate on stored columns that matches all requested records and lets the scan skip most others."""
    feed_days = (
        wishes.select("feed", to_date("asked_ts").alias("day"))
        .where(isnotnull("feed"))
        .distinct()
    )
    if len(rows := feed_days.take(_PUSHED_DAYS + 1)) <= _PUSHED_DAYS:
        return any_of(_matches_feed_and_day(delivery, feed, day) for feed, day in rows)
    if delivery.source in ("goes", "asos"):
        return lit(True)
    return is_in_date_range(
        delivery.ts, *feed_days.agg(F.min("day"), F.max("day")).first()
    )


def _matches_feed_and_day(delivery: IngestSource, feed: str, day: date) -> Column:
    if delivery.source == "goes":
        return col("path").contains(f"/{day.year:04d}/{day:%j}/")
    if delivery.source == "asos":
        return col("file_name").startswith(f"{feed}_{day.year:04d}{day:%m%d}_")
    return is_in_date_range(delivery.ts, day, day) & (
        col(delivery.feed) == feed if delivery.feed else lit(True)
    )
