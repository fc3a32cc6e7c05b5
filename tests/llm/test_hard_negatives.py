"""Tests for hard-negative mining against brute-force scoring, and for cover tree invariants."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import INF, NAN, create_df
from tests.comparing import rows
from tests.llm import brute_force
from windrow.llm import cover_tree, hard_negatives, jobs
from windrow.llm.cover_tree import CoverTree
from windrow.llm.hard_negatives import MiningConfig
from windrow.llm.ranking import TopKAccumulator

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def embeddings(spark, records):
    conflicting_columns = dict.fromkeys(
        ["id", "vector", "score", "rank", "is_anchor", "a.b"], lit("own")
    )
    return (
        create_df(spark, SCHEMA, records).coalesce(3).withColumns(conflicting_columns)
    )


def generate_clustered_vectors(n_rows, dim=8, spread=0.05):
    rng = np.random.default_rng(n_rows)
    centroids = rng.normal(size=(20, dim)) * rng.uniform(0.2, 1, size=(20, 1))
    return centroids[rng.integers(20, size=n_rows)] + spread * rng.normal(
        size=(n_rows, dim)
    )


@pytest.mark.parametrize(
    ("mining", "options"),
    [
        (MiningConfig(), {}),
        (
            MiningConfig(3, 4, 50, 110, scale=4),
            {"block_components": 700, "leaf_size": 4},
        ),
    ],
    ids=["defaults", "many ties, small blocks and leaves"],
)
def test_triplets_match_brute_force_on_edge_cases(spark, mining, options):
    vectors = generate_clustered_vectors(400).tolist()
    # Repeat one vector across a third of the rows, then add invalid, short, long, empty and large-magnitude vectors.
    vectors += [vectors[0]] * 300
    vectors += [
        None,
        [None, 1.0],
        [NAN],
        [1.0, -INF],
        [1e30],
        [2.0],
        [0.5] * 11,
        [],
        [0.0] * 8,
        [4e5 + 0.3] * 8,
    ] * 11
    records = [(i - 3, vector, i % 3) for i, vector in enumerate(vectors)]
    records += [
        *records[:20],
        (None, vectors[1], 1),
        (2002, vectors[1], None),
        (2013, vectors[2], 77),
        (11, vectors[5], 1),
    ]
    triplets_df = hard_negatives.mine_hard_negatives(
        embeddings(spark, records), col("vec_id") % 11 == 0, mining, **options
    )
    expected = brute_force.mine_triplets(
        records, lambda vec_id: vec_id % 11 == 0, mining
    )
    assert rows(triplets_df) == expected
    assert len(expected) > 500


def test_score_window_is_inclusive_and_ties_break_by_id(spark):
    scores = {
        1: (100, 0),
        2: (-5, 0),
        3: (101, 1),
        5: (100, 1),
        4: (100, 2),
        6: (80, 1),
        7: (79, 1),
        8: (-5, 1),
    }
    records = [
        (0, [1.9], 0),
        *((vec_id, [score + 0.5], label) for vec_id, (score, label) in scores.items()),
    ]
    triplets_df = hard_negatives.mine_hard_negatives(
        embeddings(spark, records), col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert rows(triplets_df) == [
        (0, 1, 1, 4, 100, 100),
        (0, 1, 2, 5, 100, 100),
        (0, 1, 3, 6, 100, 80),
    ]


@pytest.mark.parametrize(
    "table", [[], [(0, [1.0], 1)], [(0, [], 1), (1, [], 1)]], ids=len
)
def test_input_without_triplets_returns_no_rows(spark, table):
    triplets_df = hard_negatives.mine_hard_negatives(
        embeddings(spark, table), lit(True)
    )
    assert (
        triplets_df.dtypes
        == create_df(spark, hard_negatives.TRIPLETS_SCHEMA, []).dtypes
    )
    assert rows(triplets_df) == []


def test_sample_embeddings_match_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    records = rows(
        jobs.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label"
    )
    expected = brute_force.mine_triplets(
        records, lambda vec_id: vec_id % 100 == 0, MiningConfig()
    )
    assert rows(jobs.training_triplets(spark, data_dir)) == expected


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.floor(256 * generate_clustered_vectors(2000)), leaf_size=8)
    nodes, leaf_members = [tree.root], []
    for node in nodes:
        nodes += node.children
        angles = np.arccos(
            (tree.points[node.members] @ tree.points[node.centre]).clip(-1, 1)
        )
        assert (
            angles.max() - cover_tree.ANGLE_TOLERANCE
            <= node.radius
            <= cover_tree.level_radius(node.level)
        )
        for child, sibling in itertools.combinations(node.children, 2):
            separation = math.acos(
                tree.points[child.centre] @ tree.points[sibling.centre]
            )
            assert separation > cover_tree.level_radius(node.level + 1)
        if node.children:
            assert node.children[0].centre == node.centre
        else:
            leaf_members += node.members.tolist()
    assert sorted(leaf_members) == list(range(2000))


def test_descend_prunes_most_rows_but_none_in_score_window():
    vectors = np.floor(256 * generate_clustered_vectors(5000, spread=0.02))
    queries = vectors[:20]
    scores = vectors[:20] @ vectors.T
    low, high = np.quantile(scores, [0.9, 0.91], axis=1)
    is_visited = np.zeros(scores.shape, bool)
    leaves = CoverTree(vectors, 16).descend(
        queries,
        lambda idx, min_score, max_score: (max_score >= low[idx])
        & (min_score <= high[idx]),
    )
    for members, query_indices in leaves:
        is_visited[np.ix_(query_indices, members)] = True
    assert is_visited[(low[:, None] <= scores) & (scores <= high[:, None])].all()
    assert is_visited.mean() < 0.2


def test_top_k_keeps_best_distinct_rows_regardless_of_input_order():
    batches = np.random.default_rng(0).integers(-4, 5, size=(30, 3, 10))
    batches[:, 0] += 4
    top_k = TopKAccumulator(9, 4)
    for batch in batches:
        top_k.offer(*batch)
    for query in range(9):
        candidates = {
            (-score, row_id)
            for query_idx, score, row_id in np.hstack(batches).T.tolist()
            if query_idx == query
        }
        assert (
            list(zip(-top_k.scores[query], top_k.ids[query])) == sorted(candidates)[:4]
        )
