"""Pack examples into training sequences using vector bin packing.

Each example consumes capacity in three dimensions: tokens, one attention-mask segment, and loss tokens. Sequences are
filled one at a time by greedily choosing, among the examples that fit, the one whose size vector has the largest dot
product with the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Examples are
hash-partitioned into independently packed pools of a few thousand, so each pool is a representative sample of the
corpus regardless of input order.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from windrow.llm.batches import map_texts
from windrow.llm.chunks import ChunkEncoder, id_bytes, read_tokenizer
from windrow.llm.columns import unique_column_name
from windrow.workspace import broadcast_if_small, materialize_and_count

POOL_SIZE = 4096
MAX_PADDING_RATIO = 0.02
CHUNK_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
CHUNK_COLUMNS = ("start", "length", "doc_tokens", "ids")


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum capacity of one sequence in each dimension."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and return one row per chunk of at most ``max_tokens`` ids.

    Adds ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids`` (encoded as
    little-endian unsigned 32-bit integers). A null or empty text yields a single chunk containing only ``end_id``.
    """
    tokenizer = read_tokenizer(tokenizer_file)

    def encode_words(words: Collection[str]) -> dict[str, bytes]:
        tokenize = tokenizer.model.tokenize
        return {
            word: id_bytes([token.id for token in tokenize(word)]) for word in words
        }

    encoder = ChunkEncoder(tokenizer, encode_words)

    def split_into_chunks(ids: np.ndarray) -> list[tuple]:
        ids = np.append(ids, end_id).astype("<u4")
        chunks = {
            start: ids[start : start + max_tokens]
            for start in range(0, len(ids), max_tokens)
        }
        return [
            (start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks.items()
        ]

    def chunk_texts(texts: pa.Array) -> list[list]:
        token_ids = encoder(texts)
        return [
            list(
                map(
                    split_into_chunks,
                    np.split(
                        token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:-1]
                    ),
                )
            )
        ]

    chunks_col = unique_column_name(docs, "pieces")
    chunked = map_texts(
        docs, text, chunk_texts, f"{chunks_col} array<struct<{CHUNK_SCHEMA}>>", keep
    )
    return chunked.drop(*CHUNK_COLUMNS).select("*", inline(chunks_col)).drop(chunks_col)


def pack_sequences(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    tokens: str = "length",
    loss_tokens: str | None = None,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Add each example's ``sequence_id`` and its token ``offset`` in that sequence; examples are contiguous from 0.

    Without a ``loss_tokens`` column, every token contributes to the loss. Null and negative counts are treated as 0,
    and duplicate rows are separate examples. An example that exceeds a limit on its own gets null in both columns.
    Sequence ids are not consecutive. The result does not depend on the input partitioning, unless a row has so many
    duplicates that its pool has to be split.
    """
    token_counts = [
        greatest(col(name).cast("long"), lit(0))
        for name in (tokens, loss_tokens or tokens)
    ]
    sizes_col = unique_column_name(examples, "needs")
    with_sizes = examples.withColumn(
        sizes_col, array(token_counts[0], lit(1), token_counts[1])
    ).drop("sequence_id", "offset")
    nested = with_sizes.select(
        struct("*").alias("example"), monotonically_increasing_id().alias("row_no")
    )
    hashed, n_examples = materialize_and_count(
        nested.withColumn("hash", xxhash64(to_json("example"))), lit(True)
    )
    capacity = np.array(astuple(limits))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("hash")
        example = pool["example"].combine_chunks()
        sequence_idx, offset = place(
            example.field(sizes_col).flatten().to_numpy().reshape(-1, 3), capacity
        )
        sequence_id = (pool["pool"].to_numpy() << 32) + sequence_idx
        placement_arrays = [
            pa.array(values, mask=sequence_idx < 0) for values in (sequence_id, offset)
        ]
        return pa.table(
            [example, *placement_arrays], names=["example", "sequence_id", "offset"]
        )

    schema = StructType(
        [
            hashed.schema["example"],
            *(StructField(n, LongType()) for n in ("sequence_id", "offset")),
        ]
    )
    packed = (
        _assign_pools(hashed, n_examples, pool_size)
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed.select("example.*", "sequence_id", "offset").drop(sizes_col)


def place(sizes: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index (-1 if oversized) and token offset for each row of ``sizes``. Earlier rows win ties.

    The plain dot product picks large examples first, which works best when a single limit is binding. If that leaves
    too much capacity unused, a second pass uses it only for each sequence's first example and scores the rest by their
    size vectors normalized to unit length, which balances several binding limits.
    """
    # Normalize sizes and remaining space by capacity, and weight each dimension by its total demand.
    demand = (sizes[(sizes <= capacity).all(axis=1)] / capacity).sum(axis=0)
    weights = sizes * demand / capacity**2
    baseline = _pack_pool(sizes, capacity, weights, weights)
    if baseline[0].max(initial=0) <= (1 + MAX_PADDING_RATIO) * demand.max():
        return baseline
    balanced = _pack_pool(
        sizes,
        capacity,
        weights,
        weights / np.sqrt((weights * sizes).sum(axis=1, keepdims=True)),
    )
    return min(baseline, balanced, key=lambda placement: placement[0].max())


def _pack_pool(
    sizes: np.ndarray, capacity: np.ndarray, *weight_matrices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sequence_idx = np.full(len(sizes), -1, np.int64)
    offset = np.zeros(len(sizes), np.int64)
    pending = np.flatnonzero((sizes <= capacity).all(axis=1))
    sizes_by_dim, initial_weights, fill_weights = (
        np.ascontiguousarray(matrix.T) for matrix in (sizes, *weight_matrices)
    )
    current_idx = 0
    while len(pending):
        remaining = capacity.copy()
        candidates = pending
        weights = initial_weights
        while len(candidates):
            best = candidates[(remaining @ weights.take(candidates, axis=1)).argmax()]
            sequence_idx[best], offset[best] = current_idx, capacity[0] - remaining[0]
            remaining = remaining - sizes[best]
            weights = fill_weights
            candidates = candidates[
                (candidates != best)
                & (sizes_by_dim.take(candidates, axis=1) <= remaining[:, None]).all(
                    axis=0
                )
            ]
        pending = pending[sequence_idx[pending] < 0]
        current_idx = current_idx + 1
    return sequence_idx, offset


def _assign_pools(examples: DataFrame, n_examples: int, pool_size: int) -> DataFrame:
    """Assign each example to a ``pool`` by hash.

    Duplicate rows hash to the same pool, so skewed pools of at least twice ``pool_size`` are split by row number.
    """
    n_pools = n_examples // pool_size + 1
    assigned = examples.withColumn("pool", pmod("hash", lit(n_pools)))
    skewed_pools = (
        assigned.groupBy("pool")
        .agg(floor(count("*") / pool_size).alias("n_parts"))
        .where("n_parts > 1")
    )
    salt = pmod(xxhash64("row_no"), coalesce("n_parts", lit(1)))
    joined = assigned.join(broadcast_if_small(skewed_pools), "pool", "left")
    return joined.select(
        "example", "hash", (col("pool") + salt * n_pools).alias("pool")
    )
