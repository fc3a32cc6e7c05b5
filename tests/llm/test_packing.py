"""Tests for document chunking and sequence packing under token, segment and loss-token limits."""

import struct
import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from windrow.llm import jobs, packing

EXAMPLES_SCHEMA = "example int, length int, loss int"


def collect_sequences(packed_df, *columns):
    """Return the (length, *columns) tuples of each sequence, asserting that its offsets are contiguous."""
    segments_by_sequence = defaultdict(list)
    for sequence_id, *values in rows(
        packed_df, "sequence_id", "offset", "length", *columns
    ):
        segments_by_sequence[sequence_id].append(values)
    for segments in segments_by_sequence.values():
        assert [offset for offset, *_ in segments] == [
            0,
            *accumulate(length for _, length, *_ in segments),
        ][:-1]
    return [
        [tuple(segment[1:]) for segment in segments]
        for segments in segments_by_sequence.values()
    ]


def test_chunks_contain_every_token_exactly_once(spark, tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 300)] * 2
    packed_df = packing.pack_sequences(
        packing.tokenize_and_chunk(documents(spark, texts), path, 2, 64),
        packing.SequenceLimits(tokens=64),
    )
    tokens_by_doc = defaultdict(list)
    for doc_id, start, length, ids in rows(
        packed_df, "doc_id", "start", "length", "ids"
    ):
        assert (start, length) == (len(tokens_by_doc[doc_id]), len(ids) // 4)
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(path)
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 2] for text in texts
    ]
    assert all(
        sum(length for (length,) in segments) <= 64
        for segments in collect_sequences(packed_df)
    )


def test_packing_is_efficient_within_limits_and_independent_of_partitioning(spark):
    rng = Random(2)
    limits = packing.SequenceLimits(tokens=1000, segments=6, loss_tokens=400)
    lengths = [rng.randint(10, 320) for _ in range(1500)]
    examples = [
        (i, length, int(length * rng.choice((0.05, 0.75))))
        for i, length in enumerate(lengths)
    ]
    examples_df = create_df(spark, EXAMPLES_SCHEMA, examples)
    packed_dfs = [
        packing.pack_sequences(
            examples_df.repartition(n), limits, loss_tokens="loss", pool_size=600
        )
        for n in (1, 5)
    ]
    assert rows(packed_dfs[0]) == rows(packed_dfs[1])
    assert rows(packed_dfs[0], "example", "length", "loss") == examples
    loads = np.array(
        [
            (*np.sum(segments, axis=0), len(segments))
            for segments in collect_sequences(packed_dfs[0], "loss")
        ]
    )
    assert (loads <= (1000, 400, 6)).all()
    assert len(loads) < 1.2 * (loads.sum(axis=0) / (1000, 400, 6)).max()


def test_dot_product_heuristic_pairs_complementary_examples():
    demands = np.array([[50, 1, 40], [50, 1, 40], [50, 1, 10], [50, 1, 10]])
    assert packing.place(demands, np.array([100, 4, 50]))[0].tolist() == [0, 1, 0, 1]


def test_handles_edge_case_examples(spark):
    examples_df = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [(0, None, None), (1, -5, 0), (2, 11, 0), (3, 5, 11), (None, 10, 10)],
    )
    packed_df = packing.pack_sequences(
        examples_df, packing.SequenceLimits(10, 4, 10), loss_tokens="loss"
    )
    assert rows(packed_df, "example", "sequence_id") == [
        (None, 0),
        (0, 0),
        (1, 0),
        (2, None),
        (3, None),
    ]
    assert rows(packing.pack_sequences(examples_df.limit(0))) == []


def test_heavily_duplicated_row_is_distributed_across_pools(spark):
    packed_df = packing.pack_sequences(
        create_df(spark, EXAMPLES_SCHEMA, [(0, 1000, 0)] * 400), pool_size=40
    )
    assert sum(map(len, collect_sequences(packed_df))) == 400
    assert (
        len({sequence_id >> 32 for (sequence_id,) in rows(packed_df, "sequence_id")})
        == 10
    )


def test_sample_data_is_packed_with_minimal_padding(spark, sample_data):
    packed_df = jobs.packed_sequences(spark, str(sample_data / "sf0.01"))
    token_counts = [
        sum(length for (length,) in segments)
        for segments in collect_sequences(packed_df)
    ]
    assert max(token_counts) <= 4096 and sum(token_counts) > 0.99 * 4096 * len(
        token_counts
    )


def test_placement_matches_greedy_dot_product_reference():
    rng, capacity = Random(5), (64, 16, 64)
    demands = [
        (size, 1, rng.randint(0, size // 2))
        for size in rng.choices(range(1, 50), k=300)
    ]
    weights = [
        sum(demand[dim] for demand in demands) / limit
        for dim, limit in enumerate(capacity)
    ]
    pending, expected, sequence_no, remaining_capacity = (
        dict(enumerate(demands)),
        {},
        0,
        capacity,
    )
    while pending:
        dot_products = {
            i: sum(
                size * free * weight / limit**2
                for size, free, weight, limit in zip(
                    demand, remaining_capacity, weights, capacity
                )
            )
            for i, demand in pending.items()
            if all(size <= free for size, free in zip(demand, remaining_capacity))
        }
        if dot_products:
            expected[best := max(dot_products, key=dot_products.get)] = (
                sequence_no,
                capacity[0] - remaining_capacity[0],
            )
            remaining_capacity = [
                free - size for free, size in zip(remaining_capacity, pending.pop(best))
            ]
        else:
            sequence_no, remaining_capacity = sequence_no + 1, capacity
    assert (
        dict(enumerate(zip(*packing.place(np.array(demands), np.array(capacity)))))
        == expected
    )


def test_checksums_and_token_counts_match_token_ids(spark, tokenizer_dir):
    texts = [None, generate_text(Random(6), 3000)]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.WORD_VOCABULARY))
    packed_df = jobs.pack_documents(documents(spark, texts))
    for doc_id, start, length, *actual in rows(
        packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ):
        ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            jobs.END_OF_DOCUMENT,
        ]
        assert actual == [
            zlib.crc32(struct.pack(f"<{length}I", *ids[start : start + length])),
            len(ids),
        ]
