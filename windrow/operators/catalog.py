"""Queries over the mirrors' file catalogue: inventory, missing files, latest files and retention."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from windrow.config.feeds import (
    MODELS,
    SATELLITE_BANDS,
    SATELLITE_DOMAINS,
    SOURCE_NAMES,
    SOURCES,
)
from windrow.functions import cycles
from windrow.functions.columns import (
    any_of,
    evaluate_once,
    lookup,
    aliased_columns,
    fill_null,
    make_struct,
    inline_structs,
)
from windrow.functions.feed_paths import top_level_dir, forecast_file_path, parse_path
from windrow.functions.numbers import floor_div
from windrow.functions.times import (
    DAY,
    HOUR,
    floor_time,
    format_hour,
    time_bucket,
    bucket_to_timestamp,
    time_bucket_ceil,
    seconds_between,
)
from windrow.operators.runs import every_step
from windrow.operators.series import RunningSum, ChunkedSeries, force_exchange_reuse
from windrow.sources.tables import FILE_LISTING

TEMPORARY_STORAGE = "local_tmp"
TEMPORARY_LIMIT_BYTES = 100 * 2**30

_PATH_FIELDS = (
    "source",
    "feed",
    "data_ts",
    "fhr",
    "product",
    "band",
    "scan_end_ts",
    "version",
)


def describe(listing: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the parsed path fields to the listing. The fields are null for malformed paths."""
    parsed = listing.withColumn("_file", evaluate_once(parse_path("path")))
    is_well_formed = isnotnull("_file.data_ts")
    path_columns = (
        when(is_well_formed, col(f"_file.{name}")).alias(name) for name in _PATH_FIELDS
    )
    return parsed.select(
        *listing.columns, is_well_formed.alias("well_formed"), *path_columns
    )


def get_source_files(
    listing: DataFrame, sources: Sequence[str] = SOURCE_NAMES
) -> DataFrame:
    """Return the well-formed files of the given sources with their parsed path fields. Duplicates are kept."""
    candidates = listing.where(
        any_of(col("path").startswith(f"{source}/") for source in sources)
    )
    parsed = candidates.withColumn("_file", evaluate_once(parse_path("path", sources)))
    return parsed.select(*listing.columns, "_file.*").where(isnotnull("data_ts"))


def get_model_files(listing: DataFrame, *columns: str) -> DataFrame:
    """Return forecast files identified by ``bucket``, ``source``, ``cycle_ts`` and ``fhr`` instead of by path."""
    return get_source_files(listing, list(MODELS)).selectExpr(
        "bucket", "source", "data_ts AS cycle_ts", "fhr", *columns
    )


def find_missing_forecast_files(
    listing: DataFrame, hours: Mapping[str, Sequence[int]] | None = None
) -> DataFrame:
    """Find each bucket's missing files for every scheduled cycle between its first and last listed cycles.

    Models listed in ``hours`` are expected to have only the given forecast hours.
    """
    feed_keys = ["bucket", "source"]
    # The set is bounded: the path format allows at most 1,000 distinct forecast hours.
    listed_cycles = (
        get_model_files(listing)
        .groupBy(*feed_keys, "cycle_ts")
        .agg(collect_set("fhr").alias("listed_hours"))
    )
    cycle_interval = cycles.cycle_seconds("source")
    next_cycle_ts = lead("cycle_ts").over(
        Window.partitionBy(*feed_keys).orderBy("cycle_ts")
    )
    last_due = coalesce(
        time_bucket_ceil(next_cycle_ts, cycle_interval) - 1,
        time_bucket("cycle_ts", cycle_interval),
    )

    hour_overrides = {
        model: lit(sorted(set(model_hours)))
        for model, model_hours in (hours or {}).items()
    }
    expected_hours = lookup(
        "source",
        hour_overrides,
        sequence(lit(0), cycles.model_attribute("source", "last_hour")),
    )
    is_listed = col("due_ts") == col("cycle_ts")
    missing_hours = when(
        is_listed, array_except(expected_hours, "listed_hours")
    ).otherwise(expected_hours)
    return (
        every_step(
            listed_cycles, time_bucket_ceil("cycle_ts", cycle_interval), last_due, "due"
        )
        .withColumn("due_ts", bucket_to_timestamp("due", cycle_interval))
        .repartition(*feed_keys, "due_ts")
        .select(
            *feed_keys,
            col("due_ts").alias("cycle_ts"),
            explode(missing_hours).alias("fhr"),
        )
        .withColumn("path", forecast_file_path("source", "cycle_ts", "fhr"))
    )


def compute_delivery_delays(listing: DataFrame) -> DataFrame:
    """Compute delivery delay statistics per bucket and cycle. A cycle has at most 1,000 files, so the median is exact."""
    file_delay = struct(
        seconds_between("expected_ts", "modified_at").alias("delay"), "fhr"
    )
    count = size("delays")
    middle_values = (
        get("delays", floor_div(position, 2).cast("int"))
        for position in (count - 1, count)
    )
    cycle_keys = ["bucket", "source", "cycle_ts", "expected_ts"]
    return (
        get_model_files(listing, "modified_at")
        .withColumn("expected_ts", cycles.publication_time("source", "cycle_ts"))
        .groupBy(*cycle_keys)
        .agg(sort_array(collect_set(file_delay)["delay"]).alias("delays"))
        .select(
            *cycle_keys,
            *aliased_columns(
                n_files=count.cast("long"),
                n_late=size(F.filter("delays", lambda delay: delay > 0)).cast("long"),
                median_delay_seconds=sum(middle_values) / 2,
                max_delay_seconds=array_max("delays"),
            ),
        )
    )


def get_latest_radar_files(listing: DataFrame, per_station: int = 1) -> DataFrame:
    """Return the latest radar volume files per bucket, station and date, with the number of candidates."""
    if per_station < 1:
        raise ValueError("At least one file per station must be selected.")
    files = get_source_files(listing, ["nexrad"]).selectExpr(
        "bucket",
        "feed AS station",
        "to_date(data_ts) AS scan_date",
        "path",
        "data_ts AS scan_ts",
        "size_bytes",
    )
    # File names differ only by second of day and version, so a window partition has at most 172,800 of them.
    daily_window = Window.partitionBy("bucket", "station", "scan_date")
    ranked = files.distinct().withColumns(
        {
            "n_candidates": F.count("*").over(daily_window),
            "rank": row_number().over(daily_window.orderBy(desc("path"))),
        }
    )
    return ranked.where(col("rank") <= per_station).drop("rank")


def get_latest_satellite_files(listing: DataFrame) -> DataFrame:
    """Return the latest file per bucket, satellite, product, band and hour, with the product's latest scan time."""
    product_keys = ["bucket", "satellite", "product"]
    hourly = (
        get_source_files(listing, ["goes"])
        .where(col("band").isin(*SATELLITE_BANDS))
        .withColumnRenamed("feed", "satellite")
        .groupBy(*product_keys, "band", floor_time("data_ts", HOUR).alias("hour_ts"))
        .agg(
            *aliased_columns(
                path=F.max("path"),
                scan_ts=F.max("data_ts"),
                latest_scan_ts=F.max("scan_end_ts"),
            )
        )
    )
    domains = (
        when(col("product").endswith(suffix), name)
        for suffix, name in SATELLITE_DOMAINS.items()
    )
    return hourly.withColumns(
        {
            "latest_scan_ts": F.max("latest_scan_ts").over(
                Window.partitionBy(*product_keys)
            ),
            "domain": coalesce(*domains),
            "band_name": lookup("band", SATELLITE_BANDS),
        }
    )


def summarise_sources(listing: DataFrame) -> DataFrame:
    """Return the latest data timestamp and its file count for each bucket and configured source."""
    files = describe(FILE_LISTING.once(listing.select("bucket", "path")))
    file_counts = files.groupBy("bucket", "source", "data_ts").agg(
        F.count("*").alias("n_files")
    )
    source_aggs = {
        entry.source: make_struct(
            source=entry.source,
            source_type=entry.source_type,
            newest=F.max(
                when(col("source") == entry.source, struct("data_ts", "n_files"))
            ),
        )
        for entry in SOURCES
    }
    latest = (
        file_counts.groupBy("bucket")
        .agg(*aliased_columns(**source_aggs))
        .select("bucket", inline_structs(source_aggs))
    )
    return latest.select(
        "bucket",
        "source",
        "source_type",
        *aliased_columns(
            latest_ts=col("newest.data_ts"),
            cycle=when(
                col("source").isin(*MODELS),
                concat(format_hour("newest.data_ts"), lit("Z")),
            ),
            files_processed=fill_null("newest.n_files", 0),
            status=when(isnull("newest"), "unavailable").otherwise("available"),
        ),
    )


def compute_storage_totals(
    listing: DataFrame, temporary_limit_bytes: int = TEMPORARY_LIMIT_BYTES
) -> DataFrame:
    """Count files and bytes per bucket, storage type and source, and flag temporary storage that exceeds its limit."""
    top_dir = top_level_dir("path")
    source = when(top_dir.isin(*SOURCE_NAMES), top_dir).otherwise("other")
    usage = (
        FILE_LISTING.once(listing, "storage_type", "size_bytes")
        .groupBy("bucket", "storage_type", source.alias("source"))
        .agg(
            *aliased_columns(
                n_files=F.count("*"), used_bytes=F.sum(fill_null("size_bytes", 0))
            )
        )
    )
    with_totals = usage.withColumn(
        "total_bytes",
        F.sum("used_bytes").over(Window.partitionBy("bucket", "storage_type")),
    )
    is_temporary = col("storage_type") == TEMPORARY_STORAGE
    return with_totals.withColumn(
        "over_limit", is_temporary & (col("total_bytes") > temporary_limit_bytes)
    )


def evaluate_retention(listing: DataFrame, keep_cycles: Mapping[str, int]) -> DataFrame:
    """Return the distinct files with ``cycle_rank`` (1 for a feed's latest cycle) and ``verdict`` (keep or delete).

    Files with a malformed path, or whose source is not in ``keep_cycles``, are always kept.
    """
    for source, count in keep_cycles.items():
        if source not in SOURCE_NAMES:
            raise ValueError(f"Unknown source: {source}")
        if count < 1:
            raise ValueError(
                f"keep_cycles for {source} must be at least 1, not {count}."
            )

    # Malformed files use their path as the feed key, which matches no cycle and avoids skew in the join.
    feed_key = when(
        col("well_formed"), concat_ws("/", "source", "feed", "product")
    ).otherwise(col("path"))
    cycle_keys = ["bucket", "_feed", "_age"]
    output_columns = [*listing.columns, "source", "feed", "data_ts"]
    # All downstream branches reuse the deduplication shuffle, so each path is parsed once.
    parsed = force_exchange_reuse(
        describe(listing).select(*output_columns, "well_formed", "product").distinct(),
        [],
    )
    files = parsed.withColumns({"_feed": feed_key, "_age": -time_bucket("data_ts", 1)})
    newest_first = ChunkedSeries(["bucket", "_feed"], ["_age"], floor_div("_age", DAY))
    ranks = newest_first.scan(
        files.where("well_formed").select(*cycle_keys).distinct(),
        cycle_rank=RunningSum(lit(1)),
    )
    verdict = when(
        col("cycle_rank") > lookup("source", keep_cycles), "delete"
    ).otherwise("keep")
    return files.join(ranks, cycle_keys, "left").select(
        *output_columns, "cycle_rank", verdict.alias("verdict")
    )
