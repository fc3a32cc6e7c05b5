"""Tests for the generic operators, checked against brute-force results on random data with a skewed key."""

from collections import defaultdict
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, isnotnull, spark_partition_id

from tests.builders import at, create_df
from tests.comparing import assert_same_rows, rows
from windrow.operators import graphs, metrics, quantiles
from windrow.operators.asof import join_asof_timestamp
from windrow.operators.series import (
    LastNonNull,
    NextNonNull,
    Lag,
    RowsSince,
    RowsUntil,
    RunningSum,
    ChunkedSeries,
)
from windrow.session import overriding

KEYS = ("hot",) * 4 + ("a", "b", "")


@pytest.fixture
def random():
    return Random(7)


def group_by_key(keyed_rows):
    """Group rows by their first field and return ``(key, sorted rows without the key)`` pairs."""
    return [
        (key, [row[1:] for row in group])
        for key, group in groupby(sorted(keyed_rows), lambda row: row[0])
    ]


@pytest.mark.parametrize(
    ("piece_size", "broadcast_limit"), [(1, "10m"), (7, "-1"), (1000, "10m")]
)
def test_chunked_scan_matches_unchunked_window(
    spark, random, piece_size, broadcast_limit
):
    points = [
        (random.choice(KEYS), t, random.choice((None, None, None, 1, 5)))
        for t in random.sample(range(400), 150)
    ]
    expected = []
    for key, series in group_by_key(points):
        values = [value for _, value in series]
        for i, (t, _) in enumerate(series):
            last_idx = max((j for j in range(i + 1) if values[j]), default=-1)
            next_idx = min(
                (j for j in range(i + 1, len(values)) if values[j]), default=None
            )
            lookback = (
                values[i - 1] if i else None,
                values[last_idx] if last_idx >= 0 else None,
                i - last_idx,
            )
            lookahead = (values[next_idx], next_idx - i) if next_idx else (None, None)
            expected.append(
                (key, t, sum(filter(None, values[: i + 1])), *lookback, *lookahead)
            )

    measures = {
        "total": RunningSum("v"),
        "previous": Lag("v"),
        "last": LastNonNull("v"),
        "since": RowsSince(isnotnull("v")),
        "next": NextNonNull("v"),
        "until": RowsUntil(isnotnull("v")),
    }
    series = ChunkedSeries(["key"], ["t"], floor(col("t") / piece_size))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        scanned_df = series.scan(
            create_df(spark, "key string, t int, v int", points), **measures
        )
        assert_same_rows(rows(scanned_df, "key", "t", *measures), expected)


def test_chunked_scan_distributes_one_series_across_partitions_and_reuses_shuffle(
    spark,
):
    points_df = spark.range(8000).selectExpr(
        "string(id div 8000) AS key", "id AS t", "id AS v", "-id AS unused"
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scanned_df = ChunkedSeries(["key"], ["t"], floor(col("t") / 50)).scan(
            points_df, previous=Lag("v")
        )
        with_partition_id_df = scanned_df.withColumn("task", spark_partition_id())
        partition_ids = [row.task for row in with_partition_id_df.collect()]
    assert np.bincount(partition_ids).max() < 2000
    assert (
        "ReusedExchange"
        in with_partition_id_df._jdf.queryExecution().executedPlan().toString()
    )


def test_as_of_join(spark, random):
    left_rows = [
        (i, random.choice((*KEYS, "unknown")), at(minutes=15 * random.randrange(300)))
        for i in range(200)
    ]
    right_rows = [
        (random.choice(KEYS), at(minutes=15 * random.randrange(20, 250)))
        for _ in range(60)
    ] * 2
    joined_df = join_asof_timestamp(
        create_df(spark, "id int, key string, ts timestamp_ntz", left_rows),
        create_df(spark, "key string, issued timestamp_ntz", right_rows),
        ["key"],
        "ts",
        "issued",
    )
    expected = [
        (i, max((t for k, t in right_rows if k == key and t <= ts), default=None))
        for i, key, ts in left_rows
    ]
    assert rows(joined_df, "id", "issued") == expected


def test_exact_quantiles(spark, random):
    pool = [
        0.0,
        0.0,
        -1e300,
        1e300,
        1013.25,
        *(random.gauss(0, 1e-4) for _ in range(30)),
        *map(float, range(-5, 5)),
    ]
    values = [(random.choice(KEYS), random.choice(pool)) for _ in range(300)]
    values += [("one", 3.0), ("two", 1.0), ("two", 2.0)]
    probabilities = {"least": 0.0, "low": 0.25, "median": 0.5, "most": 1.0}
    counts_df = quantiles.count_values(
        create_df(spark, "key string, v double", values), ["key"], col("v")
    )
    expected = [
        (key, *map(float, np.quantile(group, list(probabilities.values()))))
        for key, group in group_by_key(values)
    ]
    assert_same_rows(
        rows(quantiles.compute_exact_quantiles(counts_df, ["key"], probabilities)),
        expected,
    )


@pytest.mark.parametrize("ticks", [1, 10, 23])
def test_trailing_windows(spark, random, ticks):
    points = [
        (random.choice(KEYS), random.randrange(-30, 200), random.randrange(9))
        for _ in range(60)
    ]
    windows = defaultdict(list)
    for key, tick, value in points:
        for window_end in range(tick, tick + ticks):
            windows[key, window_end].append(value)
    result_df = metrics.aggregate_trailing_window(
        create_df(spark, "key string, tick bigint, v int", points),
        ["key"],
        ticks,
        total="sum(v)",
    )
    assert rows(result_df) == sorted(
        (*window, sum(values)) for window, values in windows.items()
    )


def test_connected_components_of_chains_and_stars(spark, random):
    chain = random.sample(range(40), 40)
    star = list(range(100, 130))
    pairs = [("x", *pair) for pair in pairwise(chain)]
    pairs += [("x", 115, leaf) for leaf in star if leaf != 115] + [("y", 3, 2)]
    directed_edges = [
        (key, max(endpoints), min(endpoints)) for key, *endpoints in pairs
    ]
    edges_df = create_df(
        spark, "key string, node bigint, parent bigint", directed_edges * 2
    )
    expected = (
        [("x", node, 0) for node in range(1, 40)]
        + [("x", node, 100) for node in star[1:]]
        + [("y", 3, 2)]
    )
    assert rows(graphs.connected_components(edges_df, ["key"])) == expected


def test_propagate_to_roots_accumulates_steps_and_inflow(spark, random):
    parents = {cell: max(cell - random.choice((1, 1, 3)), 0) for cell in range(1, 60)}
    edges = [(0, -1, False, 5, 1.0)] + [
        (cell, parent, True, 2, 1.0) for cell, parent in parents.items()
    ]
    paths = {0: [0]}
    for cell, parent in parents.items():
        paths[cell] = [cell, *paths[parent]]
    expected = [
        (
            cell,
            -1,
            3 + 2 * len(paths[cell]),
            sum(cell in path for path in paths.values()),
        )
        for cell in paths
    ]
    forest_df = create_df(
        spark,
        "cell bigint, target bigint, is_open boolean, steps bigint, inflow double",
        edges,
    )
    assert (
        rows(graphs.propagate_to_roots(forest_df), "cell", "target", "steps", "inflow")
        == expected
    )
