"""A table of per-batch streaming query metrics: input rows, dropped rows and state size."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windrow.sources import files
from windrow.sources.stores import create_empty_df

# Maps column names to Spark's state operator metrics. Each metric is summed across operators.
_STATE_METRICS = {
    "n_dropped_by_watermark": "numRowsDroppedByWatermark",
    "n_state_rows": "numRowsTotal",
    "n_state_rows_removed": "numRowsRemoved",
    "state_bytes": "memoryUsedBytes",
}
_COUNT_COLUMNS = ("batch_id", "duration_ms", "n_rows_scanned", *_STATE_METRICS)
PROGRESS_SCHEMA = f"{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, observed map<string, map<string, string>>"


class ProgressLog:
    """Stores one record per committed batch, so a batch that is retried after a restart is counted only once.

    Spark reports progress only after committing a batch. If the process is killed before the next batch starts, the
    last committed batch has no record. This does not happen when the query fails or is drained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.query: StreamingQuery | None = None
        self.last_batch_id = -1

    def catch_up(self) -> None:
        """Record the batches that ``query`` has completed since the last call."""
        for progress in self.query.recentProgress if self.query else []:
            report = json.loads(progress.json)
            # Skip progress reports from an idle query, which carry the id of the next batch.
            if (
                report["batchId"] > self.last_batch_id
                and "addBatch" in report["durationMs"]
            ):
                operators, self.last_batch_id = (
                    report["stateOperators"],
                    report["batchId"],
                )
                totals = {
                    name: sum(op[metric] for op in operators)
                    for name, metric in _STATE_METRICS.items()
                }
                record = {
                    "batch_id": report["batchId"],
                    "duration_ms": report["durationMs"]["triggerExecution"],
                    "n_rows_scanned": report["numInputRows"],
                    **totals,
                    "observed": report.get("observedMetrics", {}),
                }
                files.write_record(
                    self.spark, f"{self.path}/{report['batchId']:012d}.json", record
                )

    def read(self) -> DataFrame:
        """Read all progress records using ``PROGRESS_SCHEMA``."""
        path_exists = files.exists(self.spark, self.path)
        return (
            self.spark.read.schema(PROGRESS_SCHEMA).json(self.path)
            if path_exists
            else create_empty_df(self.spark, PROGRESS_SCHEMA)
        )
