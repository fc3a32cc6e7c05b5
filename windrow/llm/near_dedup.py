"""Near-duplicate detection using min-max hashing.

Each permutation of a document's shingles gives two signature values, its minimum and its maximum, so a signature takes
half the hash evaluations of plain MinHash (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013). Documents that
agree on an LSH band share a bucket, and every candidate edge is verified on the full sets of 64-bit shingle hashes.

The pairs in a bucket are never enumerated. Identical sets are deduplicated first. Each bucket's members are then
compared with its most central member, the pivot, which connects most of a large cluster in linear time. The members of
all buckets with the same pivot form a pivot group (the ``circle`` column). Only groups that still contain several
components are compared pairwise, in tiles of bounded size that emit just the edges connecting those components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from windrow.llm.batches import (
    map_texts,
    mix64,
    offsets_to_segment_ids,
    sorted_distinct,
    split_words,
)
from windrow.llm.columns import row_key, unique_column_name
from windrow.llm.joins import bloom_join, join_texts
from windrow.operators.graphs import connected_components
from windrow.workspace import materialize, materialize_and_count

SHINGLES_PER_PASS = 2048
PAIRS_PER_PIVOT_COPY = 2048
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their word shingle sets have Jaccard similarity >= ``percent``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than a shingle forms a single
    shingle. The number of bands is chosen so that a pair exactly at the threshold is missed with probability
    ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_values: int = 6
    miss_rate: float = 1e-6

    @property
    def n_permutations(self) -> int:
        band_miss_rate = max(
            1 - (self.percent / 100) ** self.band_values, self.miss_rate
        )
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate) / 2)
            * self.band_values
        )

    def holds(
        self, shared: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * shared >= self.percent * (total_size - shared)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        words = split_words(texts)
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero-pad between texts so that a short text still forms one complete shingle.
        padding = self.shingle_words - 1
        padded = np.zeros(len(words.index) + padding * len(texts), np.uint64)
        padded[
            np.arange(len(words.index)) + padding * offsets_to_segment_ids(words.bounds)
        ] = hashes[words.index]
        shingles = padded
        for offset in range(1, self.shingle_words):
            shingles = mix64(shingles[:-1]) + padded[offset:]
        for text_idx, n_words in enumerate(np.diff(words.bounds)):
            start = words.bounds[text_idx] + padding * text_idx
            yield sorted_distinct(
                shingles[start : start + max(n_words - padding, min(n_words, 1))]
            )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's signature: all minima, then all maxima, so no band holds both values of one permutation."""
        seeds = np.arange(1, 2 * self.n_permutations + 1, dtype=np.uint64)
        multipliers, increments = mix64(seeds).astype(np.uint32).reshape(2, -1)
        multipliers |= 1
        minima = np.full(
            (len(shingle_sets), self.n_permutations), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        for row_min, row_max, shingles in zip(
            minima, maxima, shingle_sets, strict=True
        ):
            for start in range(0, len(shingles), SHINGLES_PER_PASS):
                permuted = multipliers[:, None] * shingles[
                    start : start + SHINGLES_PER_PASS
                ].astype(np.uint32)
                permuted += increments[:, None]
                np.minimum(row_min, permuted.min(axis=1), out=row_min)
                np.maximum(row_max, permuted.max(axis=1), out=row_max)
        return np.hstack([minima, maxima])

    def describe(self, texts: pa.Array) -> list:
        """Return each text's shingle count, shingle set digest and LSH buckets."""
        shingle_sets = list(self.shingle_sets(texts))
        position_salts = np.arange(
            2 * self.n_permutations, dtype=np.uint64
        ) << np.uint64(32)
        buckets = (
            mix64(self.signatures(shingle_sets) + position_salts)
            .reshape(len(shingle_sets), -1, self.band_values)
            .sum(axis=2)
        )
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(buckets.view(np.int64)),
        ]


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches nothing and is kept with
    a null ``component_id``. Duplicate rows get identical results; texts that share an id are compared like any others.
    """
    index, set_roots = _find_components(docs, similarity, doc_id, text)
    row_id = col("row.id")
    component_id = coalesce("root.id", "row.id")
    return bloom_join(
        index.drop("buckets"), set_roots, "set_key", "left", size="copies"
    ).select(
        row_id.alias(doc_id),
        "n_shingles",
        component_id.alias("component_id"),
        row_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows with the minimum id in their connected component, unchanged.

    Rows with the same id and text are kept or dropped together.
    """
    index, set_roots = _find_components(docs, similarity, doc_id, text)
    key_col = unique_column_name(docs, "row")
    drop_flag_col = unique_column_name(docs, "goes")
    clustered = bloom_join(
        index.select("row", "set_key"), set_roots, "set_key", size="copies"
    )
    duplicates = (
        clustered.where("row != root")
        .select(col("row").alias(key_col), lit(True).alias(drop_flag_col))
        .distinct()
    )
    flagged = bloom_join(
        docs.withColumn(key_col, row_key(doc_id, text)), duplicates, key_col, "left"
    )
    return flagged.where(col(drop_flag_col).isNull()).drop(key_col, drop_flag_col)


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row LSH index, and the ``root`` row of each ``set_key`` that has exact or near duplicates."""
    keyed = docs.select(row_key(doc_id, text).alias("row"), col(text).alias("text"))
    schema = "n_shingles bigint, set_key binary, buckets array<bigint>"
    hashed = map_texts(keyed, "text", similarity.describe, schema, ["row"])
    is_eligible = (col("n_shingles") > 0) & col("row.id").isNotNull()
    index = materialize(hashed.withColumn("set_key", when(is_eligible, col("set_key"))))
    by_set = index.where(is_eligible).groupBy("set_key", "n_shingles", "buckets")
    distinct_sets = materialize(
        by_set.agg(F.min("row").alias("row"), count("*").alias("copies"))
    )

    bucket_rows = distinct_sets.select("row", explode("buckets").alias("bucket"))
    shared_buckets = (
        bucket_rows.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("row"))
    members = materialize(
        bloom_join(bucket_rows, shared_buckets, "bucket", size="size").withColumn(
            "centrality", centrality
        )
    )

    def compute_shingles(texts: pa.Array) -> list[list]:
        return [
            [shingles.view(np.int64) for shingles in similarity.shingle_sets(texts)]
        ]

    candidates = join_texts(
        members.select("row", "centrality").distinct(), docs, doc_id, text
    )
    shingle_sets = materialize(
        map_texts(
            candidates,
            "text",
            compute_shingles,
            "shingles array<bigint>",
            ["row", "centrality"],
        )
    )
    roots = _compute_component_parents(members, shingle_sets, similarity).select(
        col("node").alias("row"), "parent"
    )
    duplicate_sets = bloom_join(
        distinct_sets.drop("buckets"), roots, "row", "left"
    ).where("copies > 1 or parent is not null")
    return index, duplicate_sets.select(
        "set_key", "copies", coalesce("parent", "row").alias("root")
    )


def _compute_component_parents(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each non-root row (``node``) to the minimum row of its connected component (``parent``)."""
    pivots = members.groupBy("bucket", "size").agg(
        F.max(struct("centrality", "row")).alias("pivot")
    )
    pivot_pairs = bloom_join(
        members.select("bucket", "row"), pivots, "bucket", size="size"
    ).where("row != pivot.row")
    group_members = materialize(
        _compare_with_pivots(
            pivot_pairs.select("row", "pivot").distinct(), shingle_sets, similarity
        )
    )

    is_large_group = col("minor_blocks") > 1
    unresolved, n_large_rows = materialize_and_count(
        _filter_multi_component_groups(group_members), is_large_group
    )
    if n_large_rows:
        large_groups = unresolved.where(is_large_group).select(*group_members.columns)
        candidates = materialize(
            large_groups.join(
                _filter_cross_component_candidates(
                    large_groups, shingle_sets, similarity
                ),
                "row",
                "left_semi",
            )
        )
        unresolved = unresolved.where(~is_large_group).unionByName(
            _filter_multi_component_groups(candidates)
        )
    matches = _find_edges_in_tiles(unresolved, shingle_sets, similarity).union(
        group_members.where("is_linked").select("row", "circle")
    )
    edges = matches.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("parent")
    )
    return connected_components(edges)


def _compare_with_pivots(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each row and pivot group (``circle``), compute ``is_linked`` to the pivot and a provisional ``component``.

    The component is identified by the most central pivot that the row matches. Pivots with many rows are salted and
    replicated across tasks to mitigate skew.
    """
    n_salts = floor(col("pivot.centrality") / PAIRS_PER_PIVOT_COPY) + 1
    salted_pairs = pairs.withColumn("salt", pmod(xxhash64("row"), n_salts))
    pivots = shingle_sets.select(
        struct("centrality", "row").alias("pivot"),
        col("shingles").alias("pivot_shingles"),
    )
    salted_pivots = pivots.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    intersection_size = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    is_linked = similarity.holds(
        intersection_size, size("shingles") + size("pivot_shingles")
    )
    joined = salted_pairs.join(shingle_sets.drop("centrality"), "row").join(
        salted_pivots, ["pivot", "salt"]
    )
    compared = joined.select(
        "row",
        "pivot",
        size("shingles").alias("n_shingles"),
        is_linked.alias("is_linked"),
    )
    best_pivot = F.max(when(col("is_linked"), col("pivot"))).over(
        Window.partitionBy("row")
    )
    component = coalesce(best_pivot["row"], "row").alias("component")
    return compared.select(
        col("pivot.row").alias("circle"), "row", "n_shingles", "is_linked", component
    )


def _filter_multi_component_groups(group_members: DataFrame) -> DataFrame:
    """Keep the members of pivot groups that contain more than one component.

    Adds the largest component (``major``) and block counts for it (``major_blocks``) and the rest (``minor_blocks``).
    """
    load = least(
        greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS)), lit(1)
    )
    component_stats = group_members.groupBy("circle", "component").agg(
        F.sum(load).alias("load"), count("*").alias("size")
    )
    group_stats = component_stats.groupBy("circle").agg(
        count("*").alias("n_components"),
        F.sum("size").alias("size"),
        F.max(struct("load", "component"))["component"].alias("major"),
        ceil(F.max("load")).alias("major_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("minor_blocks"),
    )
    return bloom_join(
        group_members, group_stats.where("n_components > 1"), "circle", size="size"
    )


def _filter_cross_component_candidates(
    group_members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep rows that share enough shingles with other components to reach the similarity threshold.

    This prunes most rows that have only a passage in common.
    """
    member_sets = (
        group_members.select("row", "n_shingles", "component")
        .distinct()
        .join(shingle_sets, "row")
    )
    shingles = member_sets.select(
        "row", "n_shingles", "component", explode("shingles").alias("shingle")
    )
    component_hash = xxhash64("component")
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("size"),
        (F.min(component_hash) < F.max(component_hash)).alias("is_shared"),
    )
    shared_shingles = bloom_join(
        shingles.drop("component"),
        shingle_stats.where("is_shared"),
        "shingle",
        size="size",
    )
    shared_counts = shared_shingles.groupBy("row", "n_shingles").count()
    return shared_counts.where(
        100 * col("count") >= similarity.percent * col("n_shingles").cast("long")
    )


def _find_edges_in_tiles(
    group_members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between the components of each pivot group.

    Each pair of blocks forms a tile, unless both belong to the largest component.
    """
    is_major = col("component") == col("major")
    row_hash = xxhash64("row")
    minor_blocks = col("minor_blocks")
    major_blocks = col("major_blocks")
    block = when(is_major, minor_blocks + pmod(row_hash, major_blocks)).otherwise(
        pmod(row_hash, minor_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_major, minor_blocks).otherwise(minor_blocks + major_blocks) - 1
    )
    replicated = group_members.select(
        "circle",
        "row",
        "component",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile = xxhash64("circle", least("block", "partner"), greatest("block", "partner"))
    tile_rows = replicated.select(tile.alias("tile"), "row", "component").join(
        shingle_sets.drop("centrality"), "row"
    )

    def find_spanning_edges(members: pa.Table) -> pa.Table:
        components = members["component"].combine_chunks()
        sizes = pc.list_value_length(members["shingles"]).to_numpy()
        adjacency = similarity.holds(
            _count_shared_shingles(members["shingles"]), sizes[:, None] + sizes
        )
        labels = _label_components(adjacency)
        return pa.table({"left": components, "right": components.take(labels)})

    schema = StructType(
        [
            StructField(side, tile_rows.schema["component"].dataType)
            for side in ("left", "right")
        ]
    )
    return (
        tile_rows.groupBy("tile")
        .applyInArrow(find_spanning_edges, schema)
        .where("left != right")
    )


def _count_shared_shingles(shingle_sets: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with the intersection size of each pair of shingle sets."""
    set_idx = pc.list_parent_indices(shingle_sets.combine_chunks()).to_numpy()
    _, shingle_idx, counts = np.unique(
        pc.list_flatten(shingle_sets).to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    order = np.argsort(shingle_idx)
    order = order[counts[shingle_idx[order]] > 1]
    set_idx = set_idx[order]
    column_idx = np.cumsum(counts > 1)[shingle_idx[order]] - 1
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for chunk in np.split(
        np.arange(len(column_idx)),
        np.flatnonzero(np.diff(column_idx // SHINGLES_PER_PASS)) + 1,
    ):
        incidence = np.zeros((len(shingle_sets), SHINGLES_PER_PASS), np.float32)
        incidence[set_idx[chunk], column_idx[chunk] % SHINGLES_PER_PASS] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (
            min_neighbor_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbor_labels)
        labels = labels[labels]
    return labels
