"""Row-level audit of the streaming station feed, including the rows dropped by its watermark."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, to_date

from windrow.functions.columns import aliased_columns, fill_null
from windrow.functions.times import DAY, HOUR, to_instant
from windrow.sources import files
from windrow.sources.tables import STATION_OBS
from windrow.streaming.inbox import BATCH_BYTES
from windrow.streaming.notices import WatermarkedJob
from windrow.streaming.tables import DailyLog
from windrow.workspace import resolve_output_root, run_concurrently, estimate_num_tasks

_COUNT_COLUMNS = ("n_rows", "n_late", "n_accepted", "n_repeated")


def stream_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    state_partitions: int | None = None,
    grace_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Count the accepted, duplicate and late rows in each daily delivery of the station feed.

    A row is late if its event time is at or before ``cutoff_ts``: the latest event time in earlier deliveries minus
    the grace period. Writes the reports to ``accepted`` and ``late``, the counts to ``ledger``, and Spark's query
    metrics to ``progress``. If a day is split across several runs, each part's cutoff is based on all preceding data,
    and the result shows the day's first cutoff.
    """
    root = resolve_output_root(spark, output_dir, "stream_delivery_audit")
    return DeliveryAudit(spark, root, state_partitions, grace_seconds).replay(data_dir)


class DeliveryAudit(WatermarkedJob):
    """Deduplicates within a watermark, so the state store holds only the last few hours of reports.

    Spark reports how many rows it dropped only after a batch, and never which ones. Each batch therefore also includes
    the raw input rows. Late rows and audit counts are written before the batch commits, so they survive a restart.
    """

    source = STATION_OBS
    ordered_by = "received_at"
    delivery_seconds = DAY
    grace_seconds = 2 * HOUR

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        state_partitions: int | None = None,
        grace_seconds: int | None = None,
    ):
        super().__init__(spark, root, state_partitions, grace_seconds)
        self.accepted = DailyLog(
            spark, f"{root}/accepted", STATION_OBS.schema, "valid_ts"
        )
        self.late = DailyLog(spark, f"{root}/late", STATION_OBS.schema, "received_at")
        ledger_schema = f"delivery_date date, cutoff_ts timestamp_ntz, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}"
        self.ledger = DailyLog(spark, f"{root}/ledger", ledger_schema, "delivery_date")

    def replay(self, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Replay the feed, choosing ``state_partitions`` on the first run if it is not set.

        The default is one partition per core, or more if the largest day needs them. Every batch commits files for each
        partition regardless of row count, so the session's archive-sized shuffle partition count would be too costly.
        """
        if not self.state_partitions and not files.list_versions(
            self.spark, f"{self.root}/checkpoint/offsets"
        ):
            daily_counts_df = (
                self.source.read(self.spark, data_dir)
                .groupBy(to_date(self.ordered_by))
                .count()
            )
            required_partitions = estimate_num_tasks(
                daily_counts_df.agg(F.max("count").alias("n_rows")), col("n_rows")
            )
            self.state_partitions = max(
                required_partitions, self.spark.sparkContext.defaultParallelism
            )
        return super().replay(data_dir, batch_bytes)

    def earliest_after(self, latest_ts: datetime) -> datetime:
        """Return a time just after ``latest_ts``. Duplicates are counted, so rewritten files must not redeliver rows."""
        return latest_ts + timedelta.resolution

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deduplicated_df = (
            stream_df.observe("read", count("*").alias("n_rows"))
            .withColumn("instant", to_instant("valid_ts"))
            .withWatermark("instant", f"{self.grace_seconds} seconds")
            .dropDuplicatesWithinWatermark(list(STATION_OBS.identity))
        )
        raw_df = stream_df.withColumn("is_accepted", lit(False))
        return raw_df.union(deduplicated_df.select(*stream_df.columns, lit(True)))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Persist so the batch is computed only once; otherwise Spark would count its dropped rows several times.
        batch_df.persist()
        try:
            cutoff = (
                files.read_record(self.spark, self._cutoff_of(batch_id))["cutoff_ts"]
                if batch_id
                else None
            )
            if latest_ts := batch_df.agg(F.max("valid_ts")).first()[0]:
                self._account_for(batch_df, batch_id, cutoff)
                batch_watermark = latest_ts - timedelta(seconds=self.grace_seconds)
                cutoff = max(
                    cutoff or "", batch_watermark.isoformat(" ", "milliseconds")
                )
            files.write_record(
                self.spark, self._cutoff_of(batch_id + 1), {"cutoff_ts": cutoff}
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        return (
            self.ledger.read()
            .groupBy("delivery_date")
            .agg(min_by("cutoff_ts", "batch_id").alias("cutoff_ts"), *totals)
        )

    def _account_for(
        self, batch_df: DataFrame, batch_id: int, cutoff: str | None
    ) -> None:
        cutoff_ts = lit(cutoff).cast("timestamp_ntz")
        is_behind_cutoff = fill_null(col("valid_ts") <= cutoff_ts, False)
        passed_dedup = col("is_accepted")
        # With back-to-back batches, Spark's late-row watermark lags by one batch and lets some late rows through.
        is_accepted = passed_dedup & ~is_behind_cutoff
        is_late = ~passed_dedup & is_behind_cutoff
        count_columns = aliased_columns(
            n_rows=count_if(~passed_dedup),
            n_late=count_if(is_late),
            n_accepted=count_if(is_accepted),
        )
        counts_df = batch_df.groupBy(
            *aliased_columns(delivery_date=to_date("received_at"), cutoff_ts=cutoff_ts)
        ).agg(*count_columns)
        run_concurrently(
            lambda: self.accepted.append(
                batch_df.where(is_accepted).drop("is_accepted"), batch_id
            ),
            lambda: self.late.append(
                batch_df.where(is_late).drop("is_accepted"), batch_id
            ),
            lambda: self.ledger.append(
                counts_df.selectExpr("*", "n_rows - n_late - n_accepted AS n_repeated"),
                batch_id,
            ),
        )

    def _cutoff_of(self, batch_id: int) -> str:
        return f"{self.root}/cutoffs/{batch_id:012d}.json"
