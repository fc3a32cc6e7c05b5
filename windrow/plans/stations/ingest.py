"""Jobs that ingest downloaded station CSV files into observation tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from windrow.config import settings
from windrow.config.feeds import VARIABLE_NAMES
from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.numbers import nan_to_null
from windrow.functions.times import is_in_time_range
from windrow.operators import reports
from windrow.operators.reports import REPORT_KEY
from windrow.sources import files, station_csv
from windrow.sources.checked_series import CheckedSeries
from windrow.sources.ledger import DailyChecksums
from windrow.sources.stores import (
    append_new_rows,
    merge_into,
    read_with_schema_of,
    rebalance,
    replace_groups,
    write_table,
)
from windrow.sources.tables import STATION_FILES, STATION_OBS
from windrow.workspace import materialize, resolve_output_root, run_concurrently


def station_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trace_value: float | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Parse station CSV files into a typed table with one row per accepted line.

    Writes ``observations``, partitioned by date, with each variable's unit and long name as column metadata.
    All other lines are quarantined in ``rejected`` with a reason, so a malformed file does not fail the job. A run
    replaces only the rows from its input files, those fetched between ``since`` (inclusive) and ``until`` (exclusive).
    """
    root = resolve_output_root(spark, output_dir, "station_csv_ingest")
    downloads = STATION_FILES.read(spark, data_dir).where(
        is_in_time_range("fetched_at", since, until)
    )
    lines = materialize(station_csv.parse_lines(downloads, trace_value))
    date = to_date("valid_ts").alias("date")
    observations = station_csv.accepted(lines).select(
        "file_id", *REPORT_KEY, *VARIABLE_NAMES, date
    )
    rebalanced_df = rebalance(observations, ["date"], REPORT_KEY)
    stored_df, _ = run_concurrently(
        lambda: replace_groups(
            rebalanced_df,
            f"{root}/observations",
            ["date"],
            downloads.select("file_id"),
            REPORT_KEY,
        ),
        lambda: _quarantine_rejected(lines, root),
    )
    return stored_df.drop("date")


def station_batch_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Store each day's downloads as one batch with a group per station, and return a summary of each group.

    Each group holds the station's latest file of the day across all runs. Writes ``observations``, partitioned by
    ``batch_date`` and sorted by station, ``groups`` (where a file without data is a valid, empty group), and
    ``batches`` with the station list. The result covers the dates of the files fetched between ``since`` (inclusive)
    and ``until`` (exclusive).
    """
    root = resolve_output_root(spark, output_dir, "station_batch_store")
    group_keys = ["batch_date", "station"]
    fetch_order = struct("fetched_at", "file_id")
    batch_date = to_date("fetched_at").alias("batch_date")
    downloads = STATION_FILES.read(spark, data_dir).where(
        is_in_time_range("fetched_at", since, until)
    )
    batch_dates = downloads.select(batch_date).distinct()
    candidate_files = downloads.select(
        batch_date,
        station_csv.parse_station_id().alias("station"),
        "fetched_at",
        "file_id",
    )
    if files.exists(spark, f"{root}/groups"):
        candidate_files = candidate_files.union(
            read_with_schema_of(candidate_files, f"{root}/groups").join(
                batch_dates, "batch_date", "left_semi"
            )
        )
    latest_files = (
        candidate_files.groupBy(*group_keys)
        .agg(F.max(fetch_order).alias("fetch"))
        .select(*group_keys, "fetch.*")
    )
    files_to_load = materialize(latest_files.join(downloads, "file_id", "left_semi"))

    lines = station_csv.parse_lines(
        downloads.join(files_to_load, "file_id", "left_semi")
    )
    observations = station_csv.accepted(lines).select(
        batch_date, "file_id", *REPORT_KEY, *VARIABLE_NAMES
    )
    rebalanced_df = rebalance(observations, ["batch_date"], REPORT_KEY)
    stored_df = replace_groups(
        rebalanced_df,
        f"{root}/observations",
        ["batch_date"],
        files_to_load.select(*group_keys),
        REPORT_KEY,
    )

    file_aggs = aliased_columns(
        n=count("*"), start_time=F.min("valid_ts"), end_time=F.max("valid_ts")
    )
    group_summaries = files_to_load.join(
        stored_df.groupBy("file_id").agg(*file_aggs), "file_id", "left"
    ).select(
        *(
            *group_keys,
            "file_id",
            fill_null("n", 0).alias("n_observations"),
            "start_time",
            "end_time",
        ),
        *(isnull("n").alias("is_empty"), "fetched_at"),
    )
    replace_groups(
        group_summaries,
        f"{root}/groups",
        ["batch_date"],
        files_to_load.select(*group_keys),
        ["station"],
    )
    groups = read_with_schema_of(group_summaries, f"{root}/groups").join(
        batch_dates, "batch_date", "left_semi"
    )
    batch_aggs = aliased_columns(
        n_stations=count("*"), stations=sort_array(collect_list("station"))
    )
    batches = replace_groups(
        groups.groupBy("batch_date").agg(*batch_aggs),
        f"{root}/batches",
        ["batch_date"],
        batch_dates,
        [],
    )
    return groups.join(batches, "batch_date").drop("fetched_at", "stations")


def station_archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded station files into the archive, replacing older reports with their revisions.

    The first run seeds ``archive``, partitioned by date, from the decoded reports. Every run then rewrites only the
    affected partitions. Each stored report records its source file, so files can be replayed or arrive out of order.
    Lines that are malformed or have no station ID are quarantined in ``rejected``.
    """
    root = resolve_output_root(spark, output_dir, "station_archive_upsert")
    archive_path = f"{root}/archive"
    seed_df = _to_archive_schema(
        reports.get_latest_reports(
            STATION_OBS.read(spark, data_dir), VARIABLE_NAMES
        ).withColumns(
            {
                "fetched_at": lit(None).cast("timestamp_ntz"),
                "file_id": lit(None).cast("long"),
            }
        ),
        was_decoded=True,
    )

    def seed_archive() -> None:
        if not files.is_complete(spark, archive_path):
            write_table(seed_df, archive_path, ["date"], REPORT_KEY)

    lines = materialize(
        station_csv.require_station(
            station_csv.parse_lines(STATION_FILES.read(spark, data_dir))
        )
    )
    latest_reports = reports.get_latest_file_reports(
        station_csv.accepted(lines), VARIABLE_NAMES
    )
    updates, *_ = run_concurrently(
        lambda: materialize(_to_archive_schema(latest_reports, was_decoded=False)),
        lambda: _quarantine_rejected(lines, root),
        seed_archive,
    )
    merge_into(
        archive_path,
        updates,
        ["date"],
        _get_latest_archived_reports,
        sort_by=REPORT_KEY,
    )

    action = (
        when(isnull("file_id"), "kept")
        .when(col("was_decoded"), "updated")
        .otherwise("inserted")
    )
    return read_with_schema_of(seed_df, archive_path).select(
        *REPORT_KEY, *VARIABLE_NAMES, action.alias("action")
    )


def station_ingest_with_qc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limits_file: str | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Incrementally ingest station files with quality control, and return counts of flagged and filled values.

    Parses only the files from days that have changed since the last run. Their reports are merged into the checked,
    gap-filled ``series`` table, partitioned by date, and only the surrounding days are rechecked. Invalid lines are
    appended to ``rejected``, and ``run.json`` records the status of the last run.
    """
    root = resolve_output_root(spark, output_dir, "station_ingest_with_qc")
    downloads = STATION_FILES.read(spark, data_dir).where(
        is_in_time_range("fetched_at", since, until)
    )
    checksums = DailyChecksums(
        downloads, STATION_FILES.identity, "fetched_at", f"{root}/_ingested_days.json"
    )
    lines = materialize(
        station_csv.require_station(station_csv.parse_lines(checksums.changed()))
    )
    series = CheckedSeries(spark, root, settings.qc_limits(limits_file))
    run_concurrently(
        lambda: series.add(station_csv.accepted(lines)),
        lambda: _quarantine_rejected(lines, root),
    )
    checksums.commit()
    n_rejected = read_with_schema_of(
        station_csv.rejected(lines), f"{root}/rejected"
    ).count()
    run_status = {
        "source": "asos",
        "success": True,
        "store": f"{root}/series",
        "n_rejected_lines": n_rejected,
    }
    files.write_record(
        spark, f"{root}/run.json", {**run_status, "finished_at": datetime.now(UTC)}
    )
    return series.totals()


def _quarantine_rejected(lines: DataFrame, root: str) -> None:
    append_new_rows(
        station_csv.rejected(lines), f"{root}/rejected", [], station_csv.LINE_KEY
    )


def _to_archive_schema(df: DataFrame, was_decoded: bool) -> DataFrame:
    value_cols = (nan_to_null(name).alias(name) for name in VARIABLE_NAMES)
    metadata_cols = aliased_columns(was_decoded=was_decoded, date=to_date("valid_ts"))
    return df.select(*REPORT_KEY, "fetched_at", "file_id", *value_cols, *metadata_cols)


def _get_latest_archived_reports(versions: DataFrame) -> DataFrame:
    """Return each report's most recently fetched version; versions without a source file have the lowest priority."""
    latest_df = versions.groupBy(*REPORT_KEY, "date").agg(
        *aliased_columns(
            report=F.max(struct("fetched_at", "file_id", *VARIABLE_NAMES)),
            was_decoded=bool_or("was_decoded"),
        )
    )
    return latest_df.select(*REPORT_KEY, "report.*", "was_decoded", "date")
