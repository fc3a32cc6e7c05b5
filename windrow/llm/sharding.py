"""Assign records to size-balanced shards through fixed virtual slots, using only built-in Spark functions.

Each record's group key (its text by default) is hashed to one of several thousand slots, and a slot map assigns each
slot to a shard. When the data grows or the shard count changes, a new map version reassigns as few slots as possible
and all other records keep their shard. Only one row per slot is collected to the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    when,
    xxhash64,
)

from windrow.functions.columns import ColumnOrName, fill_null
from windrow.llm.columns import text_or_empty, unique_column_name
from windrow.sources import files
from windrow.sources.stores import write_without_shuffle

N_SLOTS = 4096
BALANCE_TOLERANCE = 0.02
UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping, with each slot's byte and row counts at creation time.

    ``group`` and ``record_id`` are column names. ``spread_groups`` holds the hashes of groups too large to colocate;
    their records are assigned to slots by id instead.
    """

    version: int
    n_shards: int
    group: str
    record_id: str
    spread_groups: list[int]
    shards: list[int]
    n_bytes: list[int]
    n_rows: list[int]

    def slot(self) -> Column:
        """Return the expression that computes a record's virtual slot."""
        group_hash = _hash_column(self.group)
        key = when(
            group_hash.isin(self.spread_groups), _hash_column(self.record_id)
        ).otherwise(group_hash)
        return pmod(key, lit(len(self.shards))).cast("int")

    def shard_bytes(self) -> list[int]:
        """Return the total bytes per shard, ignoring slots that are unassigned or assigned to a removed shard."""
        totals = [0] * self.n_shards
        for shard, n_bytes in zip(self.shards, self.n_bytes, strict=True):
            if 0 <= shard < self.n_shards:
                totals[shard] += n_bytes
        return totals

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots whose shard differs from that in a previous version."""
        return [
            slot
            for slot, shard in enumerate(self.shards)
            if shard != previous.shards[slot]
        ]


def text_size_bytes(text: str = "text") -> Column:
    """Return the text's UTF-8 size in bytes (0 if null), plus one byte for the trailing separator."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def rebalance(
    records: DataFrame,
    n_shards: int,
    path: str,
    size: ColumnOrName | None = None,
    group: str = "text",
    record_id: str = "doc_id",
    n_slots: int = N_SLOTS,
    tolerance: float = BALANCE_TOLERANCE,
) -> SlotMap:
    """Compute slot sizes, write the next slot map version to ``path``, and return it. Previous versions are kept.

    The first version fixes ``group``, ``record_id`` and ``n_slots``. ``size`` defaults to ``text_size_bytes``, and a
    null size counts as 0. A null group is treated as the empty string. Groups are colocated unless a shard would exceed
    its target size by more than ``tolerance``, in which case the largest groups are spread by id. Rows with the same
    group and id, such as duplicates, are never separated, and a single oversized record is never split. An empty table
    produces a map with evenly distributed slots.
    """
    spark = records.sparkSession
    size = fill_null(text_size_bytes() if size is None else size, 0).cast("long")
    previous = read_slot_map(spark, path) or SlotMap(
        0, n_shards, group, record_id, [], [UNASSIGNED] * n_slots, [], []
    )
    if not 0 < n_shards <= len(previous.shards):
        raise ValueError(f"Choose from 1 to {len(previous.shards)} shards.")
    draft = replace(previous, version=previous.version + 1, n_shards=n_shards)
    balanced = _rebalance_slots(_compute_slot_sizes(draft, records, size))
    target_bytes = sum(balanced.n_bytes) / n_shards
    # Fewer than n_shards groups can exceed the first limit, and fewer than n_shards / tolerance the second.
    for limit in (target_bytes, tolerance * target_bytes):
        if max(balanced.shard_bytes()) > (1 + tolerance) * target_bytes:
            draft = replace(
                draft,
                spread_groups=sorted(
                    {
                        *draft.spread_groups,
                        *_find_oversized_groups(balanced, records, size, limit),
                    }
                ),
            )
            balanced = _rebalance_slots(_compute_slot_sizes(draft, records, size))

    version_dir = f"{path}/{balanced.version:06d}"
    files.write_record(spark, f"{version_dir}/map.json", asdict(balanced))
    files.write_record(spark, f"{version_dir}/_SUCCESS", {})
    return balanced


def read_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Read the latest slot map, at or before ``version`` if given. Return None if there is none."""
    version_dir = files.find_latest_complete_version(
        spark, path, None if version is None else version + 1
    )
    return (
        SlotMap(**files.read_record(spark, f"{version_dir}/map.json"))
        if version_dir
        else None
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns. No shuffle is needed, so this also works on streaming DataFrames."""
    with_slots = records.withColumn("virtual_slot", slot_map.slot())
    return with_slots.withColumn(
        "shard", get(_array_literal(slot_map.shards), "virtual_slot").cast("int")
    )


def assign_positions(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Apply ``assign_shards`` and add each record's contiguous, zero-based ``position`` within its shard.

    Every row gets a unique position, including duplicates. Large slots are salted so several tasks can number them.
    The input is scanned more than once, so pass a materialized table.
    """
    salt_col = unique_column_name(records, "piece")
    offset_col = unique_column_name(records, "before")
    avg_rows = sum(slot_map.n_rows) // len(slot_map.n_rows) + 1
    n_salts = get(
        _array_literal([n_rows // avg_rows + 1 for n_rows in slot_map.n_rows]),
        "virtual_slot",
    )
    salted = assign_shards(records, slot_map).withColumn(
        salt_col, pmod(F.hash(_hash_column(slot_map.record_id)), n_salts)
    )

    keys = ["shard", "virtual_slot", salt_col]
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(*keys))
    # Safe to broadcast: there are at most twice as many salted keys as slots, regardless of the record count.
    offsets = broadcast(
        salted.groupBy(*keys)
        .count()
        .select(*keys, (running_count - col("count")).alias(offset_col))
    )
    local_position = (
        row_number().over(
            Window.partitionBy(*keys).orderBy(
                slot_map.record_id, _hash_column(slot_map.group)
            )
        )
        - 1
    )
    numbered = salted.repartitionByRange(*keys).withColumn("position", local_position)
    positioned = numbered.join(offsets, keys).withColumn(
        "position", col(offset_col) + col("position")
    )
    return positioned.select(
        *(
            f"`{name.replace('`', '``')}`"
            for name in numbered.columns
            if name != salt_col
        )
    )


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the records partitioned by ``shard``. Each file holds a sorted, contiguous range of positions."""
    write_without_shuffle(
        assign_positions(records, slot_map), path, ["shard"], ["position"]
    )


def _compute_slot_sizes(slot_map: SlotMap, records: DataFrame, size: Column) -> SlotMap:
    n_bytes = [0] * len(slot_map.shards)
    n_rows = [0] * len(slot_map.shards)
    for slot, total, count in (
        records.groupBy(slot_map.slot()).agg(F.sum(size), F.count("*")).collect()
    ):
        n_bytes[slot], n_rows[slot] = total, count
    return replace(slot_map, n_bytes=n_bytes, n_rows=n_rows)


def _find_oversized_groups(
    slot_map: SlotMap, records: DataFrame, size: Column, limit: float
) -> list[int]:
    """Return the hashes of groups larger than ``limit`` bytes. Only slots above the limit are aggregated."""
    candidates = records.where(
        get(_array_literal(slot_map.n_bytes), slot_map.slot()) > limit
    )
    group_sizes = candidates.groupBy(_hash_column(slot_map.group)).agg(
        F.sum(size).alias("n_bytes")
    )
    return [
        group_hash
        for group_hash, _ in group_sizes.where(col("n_bytes") > limit).collect()
    ]


def _rebalance_slots(slot_map: SlotMap) -> SlotMap:
    """Reassign slots that have no shard or fit within their shard's excess, largest first, to the least-loaded shard."""
    shards = list(slot_map.shards)
    loads = slot_map.shard_bytes()
    n_shards = slot_map.n_shards
    target_bytes = sum(slot_map.n_bytes) / n_shards
    slots_to_assign = []
    for slot, n_bytes in sorted(enumerate(slot_map.n_bytes), key=lambda item: -item[1]):
        if not 0 <= shards[slot] < n_shards:
            shards[slot] = slot % n_shards
            slots_to_assign.append(slot)
        elif n_bytes <= loads[shards[slot]] - target_bytes:
            loads[shards[slot]] -= n_bytes
            slots_to_assign.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    # Skip empty slots so they stay evenly distributed for future records.
    for slot in filter(slot_map.n_bytes.__getitem__, slots_to_assign):
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_map.n_bytes[slot], shards[slot]))
    return replace(slot_map, shards=shards)


def _hash_column(name: str) -> Column:
    return xxhash64(text_or_empty(name))


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array column from a single string literal, to avoid passing thousands of literals to Spark."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
