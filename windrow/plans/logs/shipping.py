"""Jobs that load raw container output into the log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, to_date

from windrow.functions.store_paths import folder_name
from windrow.operators import logs
from windrow.sources import files
from windrow.sources.stores import append_table, read_with_schema_of, write_by_date
from windrow.sources.tables import LOG_LINES
from windrow.workspace import resolve_output_root


def log_shipping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append raw lines to the labelled ``logs`` table, parsing level, timestamp and message from JSON lines.

    The table is partitioned by collection date and service. The job is idempotent without a separate checkpoint:
    each run appends only the lines missing from their date partitions, so a restart creates no duplicates.
    """
    table_path = f"{resolve_output_root(spark, output_dir, 'log_shipping')}/logs"
    raw_lines = LOG_LINES.read(spark, data_dir)
    lines = LOG_LINES.once(raw_lines)
    if files.exists(spark, table_path):
        dates = raw_lines.agg(collect_set(to_date("ts"))).first()[0]
        existing_lines = spark.read.schema(
            "line_id bigint, collected_date date"
        ).parquet(table_path)
        lines = lines.join(
            existing_lines.where(col("collected_date").isin(dates)).hint("merge"),
            "line_id",
            "left_anti",
        )
    entries = logs.parse_json_lines(lines)
    partition_cols = ["collected_date", "service_folder"]
    append_table(
        entries.withColumn("service_folder", folder_name("service")),
        table_path,
        partition_cols,
        ["event_ts"],
    )
    return read_with_schema_of(entries, table_path).drop("collected_date")


def log_thinning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop_text: str = "health check",
    noisy_service: str = logs.WORKER_SERVICE,
    keep_one_in: int = 10,
) -> DataFrame:
    """Drop health checks, downsample the noisy service (weighted, 1 in 10 by default) and write ``thinned``."""
    root = resolve_output_root(spark, output_dir, "log_thinning")
    sampled_lines = logs.filter_and_sample(
        LOG_LINES.read(spark, data_dir), drop_text, noisy_service, keep_one_in
    )
    return write_by_date(sampled_lines, f"{root}/thinned", "ts", ["service", "ts"])
