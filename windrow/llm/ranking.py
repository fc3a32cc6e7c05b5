"""Shared search utilities: size-bounded query batching and top-k selection per query.

Results are ranked by score descending, then id ascending. Duplicate (score, id) pairs for a query count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, desc, floor, row_number, spark_partition_id

NO_SCORE = np.iinfo(np.int64).min
# Results are first merged in groups of this many tasks, so no single task has to process all of them.
TASKS_PER_MERGE = 1000


def batch_queries(
    queries: DataFrame, weight_fn: Callable[[Row], int], max_weight: int
) -> Iterator[list[Row]]:
    """Yield queries in batches whose total weight is at most ``max_weight``, fetching one partition at a time.

    A query that exceeds the limit on its own gets its own batch.
    """
    batch, batch_weight = [], 0
    for query in queries.toLocalIterator():
        weight = weight_fn(query)
        if batch and batch_weight + weight > max_weight:
            yield batch
            batch, batch_weight = [], 0
        batch.append(query)
        batch_weight += weight
    if batch:
        yield batch


@contextmanager
def on_executors(spark: SparkSession, fields: tuple) -> Iterator[Broadcast]:
    """Broadcast ``fields`` and destroy the broadcast on exit.

    The value is sent as a plain tuple so executors do not need this package's classes.
    """
    broadcast = spark.sparkContext.broadcast(tuple(fields))
    try:
        yield broadcast
    finally:
        broadcast.destroy()


class TopKAccumulator:
    """Track the top ``size`` rows for each query within a single task."""

    def __init__(self, n_queries: int, size: int) -> None:
        self.scores = np.full((n_queries, size), NO_SCORE)
        self.ids = np.zeros((n_queries, size), np.int64)

    @property
    def bar(self) -> np.ndarray:
        """The per-query score threshold below which a row cannot enter the top k."""
        return self.scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update the top k with candidate rows, each belonging to one query."""
        threshold = self.bar[query_indices]
        qualifies = (scores > threshold) | (
            (scores == threshold) & (ids < self.ids[query_indices, -1])
        )
        if not qualifies.any():
            return
        size = self.scores.shape[1]
        affected = np.unique(query_indices[qualifies])
        existing = [
            np.repeat(affected, size),
            self.scores[affected].ravel(),
            self.ids[affected].ravel(),
        ]
        entries = np.hstack(
            [existing, [query_indices[qualifies], scores[qualifies], ids[qualifies]]]
        )
        entries = entries[:, np.lexsort((entries[2], ~entries[1], entries[0]))]
        is_distinct = np.concatenate(
            [[True], (entries[:, 1:] != entries[:, :-1]).any(axis=0)]
        )
        query_indices, scores, ids = entries[:, is_distinct]
        ranks = np.arange(len(query_indices)) - np.searchsorted(
            query_indices, query_indices
        )
        in_top_k = ranks < size
        self.scores[query_indices[in_top_k], ranks[in_top_k]] = scores[in_top_k]
        self.ids[query_indices[in_top_k], ranks[in_top_k]] = ids[in_top_k]

    def to_batch(self, keys: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per top-k entry: its query's columns from ``keys``, followed by ``score`` and ``id``."""
        is_filled = self.scores != NO_SCORE
        columns = [
            *keys.take(np.nonzero(is_filled)[0]).columns,
            self.scores[is_filled],
            self.ids[is_filled],
        ]
        return pa.record_batch(columns, names=[*keys.schema.names, "score", "id"])


def merge_top_k(results: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Merge per-task ``TopKAccumulator`` results into the top ``size`` rows per query, with a 1-based ``rank``."""
    results = results.withColumn(
        "merge_no", floor(spark_partition_id() / TASKS_PER_MERGE)
    )
    for group_cols in ([*keys, "merge_no"], keys):
        rank = row_number().over(
            Window.partitionBy(*group_cols).orderBy(desc("score"), "id")
        )
        distinct = (
            results.select(*group_cols, "score", "id")
            .repartition(*group_cols)
            .distinct()
        )
        results = distinct.withColumn("rank", rank).where(col("rank") <= size)
    return results
