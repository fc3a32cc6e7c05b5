"""Ingestion of all five sources in one resumable run."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull

from windrow.config.feeds import SOURCE_NAMES
from windrow.functions.columns import aliased_columns
from windrow.functions.store_paths import store_path
from windrow.functions.times import is_in_time_range
from windrow.sources import files
from windrow.sources.deliveries import INGEST_SOURCES, IngestSource
from windrow.sources.stores import store
from windrow.workspace import resolve_output_root, run_concurrently

logger = logging.getLogger(__name__)


def all_sources_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sources: Sequence[str] = SOURCE_NAMES,
    since: str | None = None,
    until: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Add every source's decoded data to its date-partitioned stores, and return an ingestion summary per store.

    ``since`` and ``until`` filter records by time. Sources run concurrently, and each writes its result to
    ``runs/<run_id>/results``. A failed source is recorded and omitted from the summary; the job raises only if all
    sources fail. Without a ``run_id``, the last run is resumed if it was interrupted or had a failure. A resumed run
    skips completed sources unless their input has changed.
    """
    if unknown_sources := sorted(set(sources) - set(SOURCE_NAMES)):
        raise ValueError(f"Unknown source: {', '.join(unknown_sources)}")
    root = resolve_output_root(spark, output_dir, "all_sources_ingest")
    last_run_path = f"{root}/runs/_last.json"
    run_id = run_id or _get_unfinished_run_id(spark, last_run_path) or uuid.uuid4().hex
    files.write_record(spark, last_run_path, {"run_id": run_id, "is_finished": False})

    run_dir = f"{root}/runs/{run_id}"
    ingest = partial(_ingest_source, spark, data_dir, root, run_dir, (since, until))
    results = run_concurrently(
        *(partial(ingest, INGEST_SOURCES[source]) for source in dict.fromkeys(sources))
    )
    summaries = [summary for summary in results if summary is not None]
    if not summaries:
        raise RuntimeError(f"No source could be ingested; see {run_dir}/results.")
    run_summary = store(reduce(DataFrame.unionByName, summaries), f"{run_dir}/stores")
    files.write_record(
        spark,
        last_run_path,
        {"run_id": run_id, "is_finished": len(summaries) == len(results)},
    )
    return run_summary


def _get_unfinished_run_id(spark: SparkSession, last_run_path: str) -> str | None:
    record = (
        files.read_record(spark, last_run_path)
        if files.exists(spark, last_run_path)
        else {"is_finished": True}
    )
    return None if record["is_finished"] else record["run_id"]


def _ingest_source(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run: str,
    times: tuple[str | None, str | None],
    delivery: IngestSource,
) -> DataFrame | None:
    """Ingest one source unless this run already processed the same input. Return its summary, or None on failure."""
    try:
        records = delivery.read(spark, data_dir).where(
            is_in_time_range(delivery.ts, *times)
        )
        input_signature = repr(
            (times, files.list_data_files(spark, delivery.table.path(data_dir)))
        )
        success_marker = f"{run}/finished/{delivery.source}-{hashlib.sha256(input_signature.encode()).hexdigest()}"
        if not files.exists(spark, success_marker):
            delivery.store(records, root)
            _record_result(spark, run, delivery.source, error=None)
            files.write_record(
                spark, success_marker, {"store": f"{root}/{delivery.source}"}
            )
    except (PySparkException, Py4JError, OSError) as error:
        logger.exception("Ingestion of %s failed", delivery.source)
        _record_result(spark, run, delivery.source, error=str(error))
        return None
    return _summarize_stores(delivery, records)


def _record_result(
    spark: SparkSession, run: str, source: str, error: str | None
) -> None:
    result = {
        "source": source,
        "success": error is None,
        "error": error,
        "finished_at": datetime.now(UTC),
    }
    files.write_record(spark, f"{run}/results/{source}.json", result)


def _summarize_stores(delivery: IngestSource, records: DataFrame) -> DataFrame:
    group_columns = aliased_columns(
        ts=col(delivery.ts),
        file=col(delivery.file),
        feed=col(delivery.feed) if delivery.feed else "",
    )
    counts_per_file = (
        delivery.table.once(records, *group_columns)
        .where(isnotnull("ts"))
        .groupBy("ts", "file", "feed")
        .count()
    )
    return counts_per_file.groupBy(
        *aliased_columns(
            store_path=store_path(delivery.source, "ts", "feed"), source=delivery.source
        )
    ).agg(
        *aliased_columns(
            n_records=F.sum("count"),
            n_files=count_distinct("file"),
            first_ts=F.min("ts"),
            last_ts=F.max("ts"),
        )
    )
