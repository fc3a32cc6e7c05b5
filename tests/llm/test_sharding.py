"""Tests for virtual-slot sharding: balanced shard sizes, contiguous positions and minimal movement on rebalance."""

import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.comparing import rows, run_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_docs_df,
)
from windrow.llm import jobs, sharding


def generate_corpus(n_texts, seed=0):
    rng = Random(seed)
    return [generate_text(rng, rng.randint(3, 40)) for _ in range(n_texts)]


def assert_balanced_and_contiguous(
    assignments, n_shards, tolerance=sharding.BALANCE_TOLERANCE
):
    """Assert that the ``(shard, position, size)`` assignments give balanced shards with contiguous positions."""
    positions = defaultdict(list)
    shard_bytes = Counter()
    for shard, position, size in sorted(assignments):
        positions[shard].append(position)
        shard_bytes[shard] += size
    assert sorted(positions) == list(range(n_shards))
    assert all(
        shard_positions == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert max(shard_bytes.values()) <= (1 + tolerance) * shard_bytes.total() / n_shards


def collect_shard_assignments(assigned_df):
    return rows(assigned_df.select("shard", "position", sharding.text_size_bytes()))


def test_assigns_all_rows_by_text_hash_including_edge_cases(spark, out):
    records = [
        *enumerate([*generate_corpus(3000), *EDGE_CASE_TEXTS * 2]),
        (None, "no id"),
        (None, None),
        (5, "shared id"),
    ]
    docs = create_docs_df(spark, records + records[:9])
    slot_map = sharding.rebalance(docs, 5, out, n_slots=1024)
    assigned_df = sharding.assign_positions(docs, slot_map)
    assert assigned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "virtual_slot",
        "shard",
        "position",
    ]
    assert rows(assigned_df, "doc_id", "text", "size") == rows(
        docs, "doc_id", "text", "size"
    )
    assert_balanced_and_contiguous(
        collect_shard_assignments(assigned_df), 5, tolerance=0.001
    )

    slot_bytes = [0] * 1024
    for text, slot, shard in rows(assigned_df, "text", "virtual_slot", "shard"):
        encoded = (text or "").encode()
        assert (slot, shard) == (
            xxhash.xxh64_intdigest(encoded, seed=42) % 1024,
            slot_map.shards[slot],
        )
        slot_bytes[slot] += len(encoded) + 1
    assert slot_map.n_bytes == slot_bytes
    assert not re.search(
        "Python|Arrow|SinglePartition",
        assigned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_splits_only_oversized_groups_across_shards(spark, out):
    texts = generate_corpus(2000)
    docs = documents(
        spark,
        [*texts, *["a very common text " * 8] * 1000, *[texts[0]] * 30, *[""] * 1000],
    )
    slot_map = sharding.rebalance(docs, 8, out)
    assigned_df = sharding.assign_positions(docs, slot_map)
    assert_balanced_and_contiguous(collect_shard_assignments(assigned_df), 8)
    shards_per_text = Counter(
        text for text, _ in set(rows(assigned_df, "text", "shard"))
    )
    assert {text: n for text, n in shards_per_text.items() if n > 1} == {
        "a very common text " * 8: 8
    }


def test_rebalance_minimizes_data_movement_and_keeps_old_versions_readable(spark, out):
    docs = documents(spark, generate_corpus(4000))
    larger_docs = documents(spark, generate_corpus(4400))
    initial, unchanged, scaled_out = (
        sharding.rebalance(docs, n_shards, out) for n_shards in (8, 8, 9)
    )
    assert unchanged.moved_since(initial) == []
    moved_slots = scaled_out.moved_since(unchanged)
    assert {scaled_out.shards[slot] for slot in moved_slots} == {8}
    assert sum(scaled_out.n_bytes[slot] for slot in moved_slots) == pytest.approx(
        sum(scaled_out.n_bytes) / 9, rel=0.01
    )

    appended, scaled_in = (
        sharding.rebalance(larger_docs, n_shards, out) for n_shards in (9, 7)
    )
    assert sum(
        appended.n_bytes[slot] for slot in appended.moved_since(scaled_out)
    ) < 0.02 * sum(appended.n_bytes)
    assert {appended.shards[slot] for slot in scaled_in.moved_since(appended)} == {7, 8}
    for slot_map in (scaled_out, appended, scaled_in):
        assert max(slot_map.shard_bytes()) < 1.01 * min(slot_map.shard_bytes())
    assert [
        sharding.read_slot_map(spark, out, version) for version in (0, 1, 3, None)
    ] == [None, initial, scaled_out, scaled_in]


def test_writes_shards_sorted_by_position(spark, out):
    docs = documents(spark, generate_corpus(500)).select("doc_id", "text")
    sharding.write_shards(
        docs, sharding.rebalance(docs, 3, f"{out}/map", group="doc_id"), f"{out}/shards"
    )
    assert rows(spark.read.parquet(f"{out}/shards"), "doc_id", "text") == rows(docs)
    for shard in range(3):
        part_files = sorted(Path(out, f"shards/shard={shard}").glob("*.parquet"))
        positions = [
            position
            for path in part_files
            for position in pq.read_table(path)["position"].to_pylist()
        ]
        assert positions == list(range(len(positions))) != []


def test_handles_empty_input_and_rejects_more_shards_than_slots(spark, out):
    empty_df = documents(spark, [])
    slot_map = sharding.rebalance(empty_df, 4, out, n_slots=100)
    assert Counter(slot_map.shards) == dict.fromkeys(range(4), 25)
    assert rows(sharding.assign_positions(empty_df, slot_map), "shard") == []
    with pytest.raises(ValueError, match="1 to 100"):
        sharding.rebalance(empty_df, 101, out)


def test_splits_sample_documents_into_eight_balanced_shards(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    result = jobs.document_shards(spark, str(data_dir)).toArrow()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in rows(
            run_sql("SELECT doc_id, text FROM documents", data_dir)
        )
    ]
    assert rows(result, "doc_id", "size", "text_crc32") == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in texts
    ]
    assert_balanced_and_contiguous(
        rows(result, "shard", "slot", "size"), 8, tolerance=0.001
    )
