"""Tests for exact deduplication and the Bloom filters and joins it uses."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit, nullif, sequence, when

from tests.comparing import assert_matches_sql, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_docs_df
from windrow.llm import bloom, exact_dedup, jobs, joins

ROWS = [
    (1, "Rain"),
    (7, "RAIN"),
    (None, "rain"),
    (2, "É"),
    (3, "é"),
    (4, None),
    (5, ""),
    (6, "twice"),
    (6, "twice"),
]


def test_mark_duplicates_keeps_max_id_per_group(spark):
    assert rows(
        exact_dedup.mark_duplicates(create_docs_df(spark, ROWS)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, 7, 3, False),
        (1, 7, 3, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 2, True),
        (6, 6, 2, True),
        (7, 7, 3, True),
    ]


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = create_docs_df(spark, [*ROWS, (None, "no id"), (None, "No id")])
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id", "whole") == [
        (doc_id, "own") for doc_id in (None, 2, 3, 5, 6, 7)
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_edge_cases_match_sql(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        jobs.exact_copies(spark, str(tmp_path)), "exact_copies", tmp_path
    )


def test_sample_data_matches_sql_without_python_udfs(spark, sample_data):
    result_df = jobs.exact_copies(spark, str(sample_data / "sf0.01"))
    assert_matches_sql(result_df, "exact_copies", sample_data / "sf0.01")
    assert not any(
        operator in result_df._jdf.queryExecution().executedPlan().toString()
        for operator in ("Python", "Arrow")
    )


@pytest.mark.parametrize(
    ("max_blocks", "most_suspects"), [(bloom.MAX_BLOCKS, 1500), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_blocks, most_suspects
):
    # Each key k below 300 occurs k + 1 times, enough to overflow every counter.
    copies = explode(sequence(lit(0), when(col("id") < 300, col("id")).otherwise(0)))
    keys_df = spark.range(20_000).select("id", copies)
    candidates_df, unique_df = bloom.build_from_duplicate_keys(
        keys_df, "id", 20_000, max_blocks
    ).split(keys_df, "id")
    assert unique_df.where("id between 1 and 299").isEmpty()
    assert candidates_df.count() + unique_df.count() == keys_df.count()
    assert candidates_df.select("id").distinct().count() <= most_suspects


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bloom_join_matches_regular_join_for_hot_and_cold_keys(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    left_df = spark.range(500).select("id", nullif(col("id") % 40, lit(5)).alias("key"))
    right_df = spark.range(0, 60, 3).select(
        col("id").alias("key"), (col("id") % 2).alias("size")
    )
    assert rows(
        joins.bloom_join(left_df, right_df, "key", how, "size"), "id", "key", "size"
    ) == rows(left_df.join(right_df, "key", how), "id", "key", "size")


def test_duplicate_groups_match_brute_force(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aAéÉ ", k=rng.randrange(5))) for _ in range(300)),
    ]
    normalized = [(text or "").encode().lower() for text in texts]
    expected = []
    for doc_id, text in enumerate(normalized):
        group_ids = [
            other_id for other_id, other in enumerate(normalized) if other == text
        ]
        expected.append(
            (
                doc_id,
                max(group_ids),
                len(group_ids),
                doc_id == max(group_ids),
                sha256(text).hexdigest(),
            )
        )
    marked_df = exact_dedup.mark_duplicates(documents(spark, texts))
    assert (
        rows(marked_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )
