"""Exact substring deduplication with a distributed, sparse suffix array.

A byte is removed if it lies in a window of ``length`` bytes that also occurs at any other position (compare Lee et al.,
"Deduplicating Training Data Makes Language Models Better", 2022). ``suffix_sort`` explains how sampling about one in
``length / 4`` suffixes covers all windows without missing a duplicate.

1. Exact duplicate texts are removed entirely, and one representative takes part in the remaining steps.
2. Suffixes with a unique core hash cannot be duplicates, so they are filtered out before the shuffle.
3. The remaining suffixes are range-partitioned into evenly sized buckets, regardless of how often a passage occurs.
   Each bucket is sorted with multikey quicksort, and the common prefixes of adjacent suffixes identify its duplicates.
4. Only a bucket's first and last cores can extend into another bucket. Their windows are compared across bucket
   boundaries using 128-bit digests, each emitted once per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    decode,
    encode,
    explode,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from windrow.functions.columns import aliased_columns
from windrow.llm.batches import map_batches, map_texts, slice_batches, sorted_distinct
from windrow.llm.columns import row_key, text_or_empty, unique_column_name
from windrow.llm.joins import bloom_join, join_texts
from windrow.llm.suffix_sort import WORD_BYTES, compare_windows, find_anchors
from windrow.workspace import materialize, materialize_and_count

MIN_REPEAT_BYTES = 400
BUCKET_BYTES = 8 << 20
SPANS_SCHEMA = "array<struct<start bigint, end bigint>>"


def mark_duplicate_spans(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    output_col: str = "repeats",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add a column with the maximal ``(start, end)`` UTF-8 byte spans of each text covered by duplicate windows.

    All occurrences count, including overlapping ones and those within a single text, but a window never crosses two
    texts. Null, empty and short texts have no spans. Identical rows count as duplicates of each other; ids may be null
    or non-unique. Very long texts are processed in chunks, so Python needs little memory beyond the text itself, even
    for highly periodic input.
    """
    if length < 2 * WORD_BYTES:
        raise ValueError(f"A repeat must be at least {2 * WORD_BYTES} bytes long.")
    fingerprints = materialize(_fingerprint_documents(docs, length, doc_id, text))
    dedup_aggs = aliased_columns(
        row=F.min("row"), cores=any_value("cores"), copies=count("*")
    )
    distinct_texts = materialize(fingerprints.groupBy("digest").agg(*dedup_aggs))
    exact_duplicates = bloom_join(
        fingerprints,
        distinct_texts.where("copies > 1").select("digest", "copies"),
        "digest",
        size="copies",
    )
    full_spans = exact_duplicates.select(
        "row", lit(0).cast("long").alias("start"), col("n_bytes").alias("end")
    )

    anchors = distinct_texts.select("row", explode("cores").alias("core"))
    duplicate_cores = anchors.groupBy("core").count().where("count > 1")
    candidates = (
        bloom_join(anchors, duplicate_cores, "core", size="count")
        .groupBy("row")
        .agg(collect_set("core").alias("cores"))
    )
    partial_spans = _find_duplicate_spans(
        join_texts(candidates, docs, doc_id, text), length, bucket_bytes
    )

    key_col = unique_column_name(docs, "row")
    grouped_spans = full_spans.unionByName(partial_spans).groupBy(
        col("row").alias(key_col)
    )
    sorted_spans = grouped_spans.agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    keyed = docs.withColumn(key_col, row_key(doc_id, text)).drop(output_col)
    marked = bloom_join(
        keyed,
        sorted_spans.select(key_col, _merge_spans(col("spans")).alias(output_col)),
        key_col,
        "left",
    )
    return marked.withColumn(
        output_col, coalesce(output_col, array().cast(SPANS_SCHEMA))
    ).drop(key_col)


def get_retained_spans(text: Column, duplicate_spans: Column) -> Column:
    """Return the byte segments before, between and after the duplicate spans. A boundary may split a character."""

    def extract_segments(data: Column) -> Column:
        starts = concat(array(lit(0)), duplicate_spans["end"])
        ends = concat(duplicate_spans["start"], array(F.length(data)))
        return zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    # Passing the bytes through a lambda casts the text once instead of once per segment.
    return transform(array(text.cast("binary")), extract_segments)[0]


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the spans found by ``mark_duplicate_spans`` from each text, along with any characters they split.

    Rows whose entire text is removed are dropped. Rows without duplicates, including null and empty texts, are unchanged.
    """
    spans_col = unique_column_name(docs, "repeats")
    marked = mark_duplicate_spans(docs, length, doc_id, text, spans_col)
    has_duplicates = size(spans_col) > 0
    retained_text = array_join(
        transform(get_retained_spans(col(text), col(spans_col)), _decode_complete_utf8),
        "",
    )
    deduplicated = marked.withColumn(
        text, when(has_duplicates, retained_text).otherwise(col(text))
    )
    return deduplicated.where(~has_duplicates | (col(text) != "")).drop(spans_col)


def _fingerprint_documents(
    docs: DataFrame, length: int, doc_id: str, text: str
) -> DataFrame:
    """Return the row key, size, digest and core hashes of each text with at least ``length`` bytes.

    Each hash is listed at most twice per row.
    """
    keyed = docs.select(
        row_key(doc_id, text).alias("row"), text_or_empty(text).alias("text")
    )
    with_metadata = keyed.withColumns(
        {"n_bytes": octet_length("text"), "digest": unhex(sha2("text", 256))}
    )
    eligible = with_metadata.where(col("n_bytes") >= length)
    hash_cores = partial(_compute_core_hashes, length=length)
    return map_texts(
        eligible,
        "text",
        hash_cores,
        "cores array<bigint>",
        ["row", "n_bytes", "digest"],
    )


def _compute_core_hashes(texts: pa.Array, length: int) -> list[pa.ListArray]:
    def keep_at_most_two(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[:, np.lexsort(pairs[::-1])]
        return np.hstack(
            [pairs[:, :2], pairs[:, 2:][:, (pairs[:, 2:] != pairs[:, :-2]).any(axis=0)]]
        )

    chunks = (
        keep_at_most_two(np.stack([anchors.text_no, anchors.core_hash]))
        for anchors in find_anchors(texts, length)
    )
    text_indices, hashes = keep_at_most_two(
        np.hstack([np.zeros((2, 0), np.int64), *chunks])
    )
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32),
            hashes,
        )
    ]


def _find_duplicate_spans(
    texts: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return ``(row, start, end)`` spans covering the duplicate windows whose core hash is in the text's ``cores``."""
    span_schema = (
        f"row {texts.schema['row'].dataType.simpleString()}, start bigint, end bigint"
    )
    extract_suffixes = partial(_extract_suffixes, length=length)
    search_bucket = partial(_find_duplicates_in_bucket, length=length)
    extracted = map_batches(
        texts.select("row", "cores", "text"),
        extract_suffixes,
        f"{span_schema}, lead binary, suffix binary",
    )
    has_suffix = col("suffix").isNotNull()
    extracted, n_suffixes = materialize_and_count(extracted, has_suffix)

    n_buckets = n_suffixes * (length + length // 4) // bucket_bytes + 1
    buckets = extracted.where(has_suffix).repartitionByRange(
        n_buckets, "suffix", xxhash64("row", "start")
    )
    bucket_results = materialize(
        map_batches(buckets, search_bucket, f"{span_schema}, digest binary")
    )
    # Each bucket emits a boundary window only once, so a digest has at most one row per bucket.
    boundary_windows = bucket_results.where("digest is not null")
    cross_bucket = boundary_windows.join(
        boundary_windows.groupBy("digest").count().where("count > 1"), "digest"
    )
    span_dfs = (
        extracted.where(~has_suffix),
        bucket_results.where("digest is null"),
        cross_bucket,
    )
    return reduce(
        DataFrame.union, (spans.select("row", "start", "end") for spans in span_dfs)
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes at candidate cores.

    A suffix that repeats within a chunk of one text is emitted once, and its occurrences are emitted as duplicate spans
    with a null ``suffix``.
    """
    for batch in slice_batches(batches):
        # Cores can be pooled across the batch: a candidate in one text is a candidate in every text that contains it.
        cores = sorted_distinct(batch["cores"].flatten().to_numpy())
        for anchors in find_anchors(batch["text"], length):
            is_candidate = (
                cores[np.searchsorted(cores, anchors.core_hash) % len(cores)]
                == anchors.core_hash
            )
            runs = np.stack(
                [anchors.first, anchors.position, anchors.last + length], axis=1
            )[is_candidate]
            text_indices, starts = np.unique(
                anchors.text_no[is_candidate], return_index=True
            )
            records = [
                (text_idx, *record)
                for text_idx, (low, high) in zip(
                    text_indices.tolist(), pairwise([*starts, len(runs)]), strict=True
                )
                for record in _deduplicate_suffixes(
                    batch["text"][text_idx].as_buffer(), runs[low:high]
                )
            ]
            if records:
                row_indices, *columns = map(pa.array, zip(*records, strict=True))
                yield pa.record_batch(
                    [batch["row"].take(row_indices), *columns],
                    ["row", "start", "end", "lead", "suffix"],
                )


def _deduplicate_suffixes(text: pa.Buffer, runs: np.ndarray) -> Iterator[tuple]:
    offset = int(runs.min())
    data = text[offset : int(runs.max())].to_pybytes()
    first_spans: dict[tuple[bytes, bytes], tuple[int, int]] = {}
    is_duplicate = np.zeros(len(data) + 2, bool)
    for start, anchor, end in map(np.ndarray.tolist, runs - offset):
        content = data[start:anchor], data[anchor:end]
        first_start, first_end = first_spans.setdefault(content, (start, end))
        if first_start == start:
            yield offset + start, offset + end, *content
        else:
            is_duplicate[1 + first_start : 1 + first_end] = is_duplicate[
                1 + start : 1 + end
            ] = True
    for start, end in (
        (offset + np.flatnonzero(np.diff(is_duplicate))).reshape(-1, 2).tolist()
    ):
        yield start, end, None, None


def _find_duplicates_in_bucket(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket's boundary windows with their digests, followed by the spans duplicated within the bucket."""
    batches = list(batches)
    if not batches:
        return
    bucket = pa.concat_batches(batches)
    leads, suffixes = (
        bucket[name].to_numpy(zero_copy_only=False).tolist()
        for name in ("lead", "suffix")
    )
    anchors = bucket["start"].to_numpy() + np.fromiter(map(len, leads), np.int64)

    def build_span_batch(
        indices: np.ndarray,
        max_distance: np.ndarray | int,
        min_distance: np.ndarray | int,
        digests: list,
    ) -> pa.RecordBatch:
        bounds = [
            anchors[indices] - max_distance,
            anchors[indices] - min_distance + length,
        ]
        arrays = [bucket["row"].take(indices), *bounds, pa.array(digests, pa.binary())]
        return pa.record_batch(arrays, names=["row", "start", "end", "digest"])

    min_distance = np.full(len(leads), length)
    max_distance = np.full(len(leads), -1)
    for distance, indices, is_duplicate, is_first, is_boundary in compare_windows(
        leads, suffixes, length
    ):
        duplicates, boundary_indices = (
            indices[is_duplicate],
            indices[is_first & is_boundary],
        )
        min_distance[duplicates], max_distance[duplicates] = (
            np.minimum(min_distance[duplicates], distance),
            distance,
        )
        if len(boundary_indices):
            windows = (
                leads[i][len(leads[i]) - distance :] + suffixes[i][: length - distance]
                for i in boundary_indices
            )
            yield build_span_batch(
                boundary_indices,
                distance,
                distance,
                list(map(xxhash.xxh3_128_digest, windows)),
            )
    duplicates = np.flatnonzero(max_distance >= 0)
    yield build_span_batch(
        duplicates,
        max_distance[duplicates],
        min_distance[duplicates],
        [None] * len(duplicates),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by start.

    With starts and ends sorted independently, a gap follows the i-th end if the next start is greater than it.
    """

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = struct(
        spans["start"].alias("starts"), sort_array(spans["end"]).alias("ends")
    )
    return transform(array(sorted_bounds), merge_intervals)[0]


def _decode_complete_utf8(data: Column) -> Column:
    """Decode UTF-8 bytes, dropping incomplete characters at either end."""
    partial_char_pattern = r"^[\x80-\xbf]+|(?:[\xc0-\xff]|[\xe0-\xff][\x80-\xbf]|[\xf0-\xff][\x80-\xbf]{2})\z"
    return encode(
        regexp_replace(decode(data, "ISO-8859-1"), partial_char_pattern, ""),
        "ISO-8859-1",
    ).cast("string")
