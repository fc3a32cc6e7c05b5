"""Tests for suffix-array deduplication, checked against a brute-force count of every window."""

import tracemalloc
from itertools import islice
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, create_docs_df
from windrow.llm import suffix_dedup, suffix_sort


def spans(marked_df):
    return [
        [(span["start"], span["end"]) for span in repeats]
        for *_, repeats in rows(marked_df, "doc_id", "text", "repeats")
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 2, 500])
def test_multikey_quicksort_matches_builtin_sort(n_rows):
    keys = np.random.default_rng(1).integers(3, size=(n_rows, 7)).astype(np.uint64)
    assert keys[suffix_sort.multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize(
    ("length", "bucket_bytes"),
    [(17, 9000), (400, 9000), (400, suffix_dedup.BUCKET_BYTES)],
)
def test_duplicate_spans_match_brute_force_within_and_across_buckets(
    spark, length, bucket_bytes
):
    rng = Random(length)

    def random_text(size, alphabet="ab\x00é"):
        return "".join(rng.choices(alphabet, k=size))

    passage = random_text(3 * length)
    intra_doc_repeat = random_text(length)
    excerpts = (
        passage[rng.randrange(length) :][: rng.randint(length // 2, 2 * length)]
        for _ in range(120)
    )
    texts = [
        random_text(rng.randrange(length))
        + excerpt
        + random_text(rng.randrange(length))
        for excerpt in excerpts
    ]
    for size in (length - 1, length, length + 1):
        substring = random_text(size, "klmnopq")
        texts += [f"<{substring}>", f"[{substring}]", substring[::-1], substring[::-1]]
    split_text = random_text(length, "rstuvw")
    texts += [
        split_text[:9],
        split_text[9:],
        split_text,
        f"{intra_doc_repeat}|{intra_doc_repeat}",
        "z" * length,
        "y" * (length + 1),
        "01" * 80_000,
    ]
    texts += EDGE_CASE_TEXTS
    marked_df = suffix_dedup.mark_duplicate_spans(
        documents(spark, texts), length, bucket_bytes=bucket_bytes
    )
    assert spans(marked_df) == brute_force.repeats(texts, length)


def test_span_removal_respects_utf8_boundaries_and_handles_null_and_duplicate_ids(
    spark,
):
    passage = generate_text(Random(1), 20)
    duplicate_text = generate_text(Random(2), 20)
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    passage_rows = [
        (1, f"one ä{passage}é two"),
        (1, f"three Ť{passage}è four"),
        (None, f"{passage}!"),
    ]
    docs = create_docs_df(
        spark,
        [
            *passage_rows,
            (2, duplicate_text),
            (2, duplicate_text),
            (3, None),
            (4, ""),
            (5, "short"),
            (5, "short"),
        ],
    )
    deduplicated_df = suffix_dedup.remove_duplicate_spans(docs, 50)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id", "text", "repeats") == [
        (*row, "own")
        for row in [
            (None, "!"),
            (1, "one  two"),
            (1, "three  four"),
            (3, None),
            (4, ""),
            (5, "short"),
            (5, "short"),
        ]
    ]


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert rows(suffix_dedup.mark_duplicate_spans(documents(spark, []))) == []
    with pytest.raises(ValueError, match="at least 16"):
        suffix_dedup.mark_duplicate_spans(documents(spark, []), 15)


def test_marks_duplicate_rows_regardless_of_batch_offset(spark):
    text = generate_text(Random(3), 6000)
    assert len(text) > suffix_sort.WINDOWS_PER_PASS
    marked_df = suffix_dedup.mark_duplicate_spans(
        create_docs_df(spark, [(1, text), (1, text)]).coalesce(1)
    )
    assert spans(marked_df) == [[(0, len(text.encode()))]] * 2


def test_memory_is_bounded_for_large_single_character_text():
    texts = pa.array(["x" * (8 << 20)])
    tracemalloc.start()
    try:
        (core_hashes,) = suffix_dedup._compute_core_hashes(texts, 400)
        batches = suffix_dedup._extract_suffixes(
            [pa.record_batch({"row": [1], "cores": core_hashes, "text": texts})], 400
        )
        # Check only two batches: tracemalloc slows suffix extraction considerably, and all batches are alike.
        first, second = (batch.to_pydict() for batch in islice(batches, 2))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 << 20
    assert len(core_hashes[0]) == len(first["start"]) == 2
    assert first["start"][-1] == 0 and second["start"][-1] < first["end"][-1]
