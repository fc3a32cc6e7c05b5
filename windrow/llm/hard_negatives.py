"""Hard negative mining for contrastive training: find rows with another label that score almost as high as a positive.

Scores are inner products of integer-quantized vectors, so results are exact and reproducible across machines.
Candidates are never shuffled. Instead, anchors are sent to the executors in bounded blocks, and each block scans the
candidates twice: once for positives and once for negatives in the score window below each positive. Each task searches
cover trees built over its own partition and emits only its local top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
)

from windrow.llm.batches import map_batches, slice_batches
from windrow.llm.cover_tree import LEAF_SIZE, CoverTree
from windrow.llm.ranking import (
    TopKAccumulator,
    merge_top_k,
    batch_queries,
    on_executors,
)
from windrow.sources.stores import create_empty_df
from windrow.workspace import materialize

BLOCK_COMPONENTS = 1 << 20
TREE_COMPONENTS = 1 << 20
ANCHORS_PER_TRAVERSAL = 1024
SCORE_LIMIT = 1 << 62
MAX_EXACT_DOUBLE_INT = 1 << 53
TRIPLETS_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    A vector component ``x`` is quantized to ``floor(scale * x)``. Negatives must score between ``least_percent`` and
    ``most_percent`` of the positive's score.
    """

    n_positives: int = 5
    n_negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive lower and upper bounds on a negative's score."""
        bounds = (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )
        return tuple(max(-SCORE_LIMIT, min(bound, SCORE_LIMIT)) for bound in bounds)


class _TopKSearch(NamedTuple):
    """A query for the top ``size`` rows in each anchor's score windows, among either same-label or other-label rows.

    ``low`` and ``high`` have one row per anchor and one column per window. ``keys`` identifies the windows in row-major
    order.
    """

    ids: np.ndarray
    labels: pa.DictionaryArray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keys: pa.RecordBatch
    of_own_label: bool
    size: int


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_components: int = BLOCK_COMPONENTS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``TRIPLETS_SCHEMA`` rows of each anchor, its top same-label positives and each positive's top negatives.

    Matches are ranked by descending score, with ties broken by lowest id. An anchor or positive with fewer matches than
    requested gets all of them, and one with none produces no rows. A row is excluded if its id, label or vector is
    null, or if a component is null, non-finite or large enough that a score could overflow 64 bits. Short vectors are
    zero-padded. Duplicate rows count once. If distinct rows share an id, all are candidates and the minimum by label
    and vector is the anchor. Other columns are ignored.

    Results do not depend on ``block_components`` (the anchor block size) or ``leaf_size``. The trees prune most rows
    when vectors are clustered. For uniformly distributed high-dimensional vectors, the search degrades to brute force.
    """
    candidates = df.select(
        col(row_id).cast("long").alias("id"),
        col(label).cast("string").alias("label"),
        col(vector).alias("vector"),
        is_anchor.alias("is_anchor"),
    ).where(
        isnotnull("id")
        & isnotnull("label")
        & _is_valid_vector(col("vector"), config.scale)
    )
    anchors = (
        candidates.where("is_anchor")
        .groupBy("id")
        .agg(F.min(struct("label", "vector")).alias("least"))
    )
    # Count each anchor's top-k state toward the block size, since it is significant when vectors are short.
    top_k_state_size = config.n_positives * config.n_negatives
    blocks = batch_queries(
        anchors.select("id", "least.*"),
        lambda row: len(row.vector) + top_k_state_size,
        block_components,
    )
    triplet_dfs = (
        _mine_block(candidates.drop("is_anchor"), block, config, leaf_size)
        for block in blocks
    )
    return reduce(
        DataFrame.unionByName,
        triplet_dfs,
        create_empty_df(df.sparkSession, TRIPLETS_SCHEMA),
    )


def _is_valid_vector(vector: Column, scale: int) -> Column:
    # array_contains returns null for a vector with a null but no NaN, so this also rejects null components.
    is_complete = ~array_contains(vector, lit(float("nan")).cast("float"))
    max_abs = greatest(
        array_max(vector).cast("double"), -array_min(vector).cast("double"), lit(0.0)
    )
    return is_complete & (F.pow(max_abs * scale + 1, 2) * F.size(vector) < SCORE_LIMIT)


def _mine_block(
    candidates: DataFrame, block: list[Row], config: MiningConfig, leaf_size: int
) -> DataFrame:
    ids, labels, vectors = zip(*sorted(block), strict=True)
    ids, dim = np.array(ids), max(map(len, vectors))
    quantized = _quantize_vectors(
        pa.array(vectors, pa.list_(pa.float64())), config.scale, dim
    )
    anchors = ids, pa.array(labels).dictionary_encode(), quantized

    max_scores = np.full((len(ids), 1), SCORE_LIMIT)
    search = _TopKSearch(
        *anchors,
        -max_scores,
        max_scores,
        pa.record_batch({"anchor_id": ids}),
        True,
        config.n_positives,
    )
    positives = _run_search(search, candidates, config.scale, leaf_size).toArrow()

    # Windows start out empty (low > high), so an anchor's unfilled positive slots match no negatives.
    positive_id, positive_score, low, high = np.zeros(
        (4, len(ids), config.n_positives), np.int64
    )
    low[:], high[:] = SCORE_LIMIT, -SCORE_LIMIT
    idx = (
        np.searchsorted(ids, positives["anchor_id"].to_numpy()),
        positives["rank"].to_numpy() - 1,
    )
    positive_id[idx], positive_score[idx] = (
        positives["id"].to_numpy(),
        positives["score"].to_numpy(),
    )
    low[idx], high[idx] = (
        np.array(list(map(config.window, positives["score"].to_pylist())), np.int64)
        .reshape(-1, 2)
        .T
    )
    key_arrays = [
        np.repeat(ids, config.n_positives),
        positive_id.ravel(),
        positive_score.ravel(),
    ]
    keys = pa.record_batch(
        key_arrays, names=["anchor_id", "positive_id", "positive_score"]
    )
    negatives = _run_search(
        _TopKSearch(*anchors, low, high, keys, False, config.n_negatives),
        candidates,
        config.scale,
        leaf_size,
    )
    return negatives.withColumnsRenamed(
        {"id": "negative_id", "score": "negative_score"}
    )


def _run_search(
    search: _TopKSearch, candidates: DataFrame, scale: int, leaf_size: int
) -> DataFrame:
    """Return a materialized table of each window's keys and its top candidates' ``score``, ``id`` and ``rank``."""
    key_cols = search.keys.schema.names
    with on_executors(candidates.sparkSession, search) as shared_search:

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_search = _TopKSearch(*shared_search.value)
            top_k = TopKAccumulator(local_search.low.size, local_search.size)
            for batch in slice_batches(batches, TREE_COMPONENTS):
                indexed_batch = _IndexedBatch(batch, local_search, scale, leaf_size)
                for start in range(0, len(local_search.ids), ANCHORS_PER_TRAVERSAL):
                    indexed_batch.offer_to(
                        top_k,
                        np.arange(len(local_search.ids))[
                            start : start + ANCHORS_PER_TRAVERSAL
                        ],
                    )
            yield top_k.to_batch(local_search.keys)

        schema = ", ".join(f"{name} bigint" for name in (*key_cols, "score", "id"))
        return materialize(
            merge_top_k(
                map_batches(candidates, search_batches, schema), key_cols, search.size
            )
        )


class _IndexedBatch:
    """A batch of candidates indexed by a cover tree."""

    def __init__(
        self, batch: pa.RecordBatch, search: _TopKSearch, scale: int, leaf_size: int
    ) -> None:
        self.search = search
        self.ids = batch["id"].to_numpy()
        self.labels = (
            pc.index_in(batch["label"], search.labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        self.vectors = _quantize_vectors(
            batch["vector"], scale, search.vectors.shape[1]
        )
        self.tree = CoverTree(self.vectors, leaf_size)
        score_bound = self.tree.norm * np.linalg.norm(search.vectors, axis=1).max()
        # Use float64 whenever it gives exact inner products, since it is many times faster than int64.
        self.number = np.float64 if 2 * score_bound < MAX_EXACT_DOUBLE_INT else np.int64

    def offer_to(self, top_k: TopKAccumulator, anchor_indices: np.ndarray) -> None:
        """Traverse the tree for the given anchors, score the rows in each leaf they reach and update ``top_k``."""
        search = self.search
        thresholds = top_k.bar.reshape(search.low.shape)

        def get_min_scores(indices: np.ndarray) -> np.ndarray:
            return np.maximum(search.low[indices], thresholds[indices])

        def should_visit(
            query_indices: np.ndarray, lower: np.ndarray, upper: np.ndarray
        ) -> np.ndarray:
            active_anchors = anchor_indices[query_indices]
            return (
                (upper[:, None] >= get_min_scores(active_anchors))
                & (lower[:, None] <= search.high[active_anchors])
            ).any(axis=1)

        queries = search.vectors[anchor_indices].astype(self.number)
        for leaf_rows, query_indices in self.tree.descend(queries, should_visit):
            # A leaf of identical vectors can be arbitrarily large, so score it in chunks.
            for row_indices in np.split(
                leaf_rows, range(LEAF_SIZE, len(leaf_rows), LEAF_SIZE)
            ):
                scores = (
                    queries[query_indices]
                    @ self.vectors[row_indices].astype(self.number).T
                )
                meets_threshold = scores >= get_min_scores(
                    anchor_indices[query_indices]
                ).min(axis=1, keepdims=True).astype(self.number)
                query_pos, row_pos = np.divmod(
                    np.flatnonzero(meets_threshold), len(row_indices)
                )
                self._offer(
                    top_k,
                    anchor_indices[query_indices[query_pos]],
                    row_indices[row_pos],
                    scores[meets_threshold].astype(np.int64),
                )

    def _offer(
        self,
        top_k: TopKAccumulator,
        anchor_indices: np.ndarray,
        row_indices: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        search = self.search
        is_same_label = (
            self.labels[row_indices] == search.labels.indices.to_numpy()[anchor_indices]
        )
        is_eligible = (is_same_label == search.of_own_label) & (
            self.ids[row_indices] != search.ids[anchor_indices]
        )
        in_window = (search.low[anchor_indices] <= scores[:, None]) & (
            scores[:, None] <= search.high[anchor_indices]
        )
        matches, window_indices = np.nonzero(in_window & is_eligible[:, None])
        top_k.offer(
            anchor_indices[matches] * search.low.shape[1] + window_indices,
            scores[matches],
            self.ids[row_indices[matches]],
        )


def _quantize_vectors(vectors: pa.ListArray, scale: int, dim: int) -> np.ndarray:
    """Truncate or zero-pad each vector to ``dim`` components, then scale and floor them to integers."""
    components = (
        pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
        .flatten()
        .fill_null(0)
        if dim
        else []
    )
    return (
        np.floor(scale * np.asarray(components, np.float64))
        .astype(np.int64)
        .reshape(len(vectors), dim)
    )
