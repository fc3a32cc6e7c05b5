"""Tests for threshold-scaled sketches, using full shingle sets as the reference."""

from random import Random

import pytest

from tests.builders import create_df
from tests.comparing import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from windrow.llm import fingerprints
from windrow.llm.fingerprints import sketch

PAIRS_SCHEMA = "pair int, text string, other string"


def test_estimates_are_exact_without_scaling(spark):
    rng = Random(1)
    pairs = [
        (i, generate_text(rng, 1 + 9 * i, "a b"), generate_text(rng, 200, "a b"))
        for i in range(12)
    ]
    result_df = fingerprints.compare_texts(
        create_df(spark, PAIRS_SCHEMA, pairs),
        {"other": "other"},
        shingle_words=2,
        scale=1,
    )
    shingle_sets = [
        (i, brute_force.shingles(text, 2), brute_force.shingles(other, 2))
        for i, text, other in pairs
    ]
    expected = [
        (i, len(left & right) / len(left | right), len(left & right) / len(left))
        for i, left, right in shingle_sets
    ]
    assert rows(result_df, "pair", "near_other", "contained_in_other") == expected


def test_detects_containment_in_much_longer_text(spark):
    rng = Random(2)
    shared = generate_text(rng, 500)
    unique = generate_text(rng, 500)
    filler = generate_text(rng, 100_000)
    pairs_df = create_df(
        spark,
        PAIRS_SCHEMA,
        [
            (0, shared, f"{filler} {shared}"),
            (1, f"{shared} {unique}", f"{filler} {shared}"),
        ],
    )
    full_overlap, half_overlap = rows(
        fingerprints.compare_texts(pairs_df, {"book": "other"}),
        "pair",
        "contained_in_book",
        "near_book",
    )
    assert full_overlap[1] == 1 and full_overlap[2] < 0.01
    assert half_overlap[1] == pytest.approx(0.5, abs=0.12)


def test_merged_and_downsampled_sketches_match_direct_sketches(spark):
    left = generate_text(Random(3), 400)
    right = generate_text(Random(4), 400)
    texts_df = create_df(
        spark, "a string, b string, both string", [(left, right, f"{left} {right}")]
    )
    merged_col = fingerprints.merge(sketch("a", 1, 4), sketch("b", 1, 4))
    merged, expected_merged, downsampled, expected_downsampled = texts_df.select(
        merged_col,
        sketch("both", 1, 4),
        fingerprints.downsample_sketch(merged_col, 16),
        sketch("both", 1, 16),
    ).first()
    assert merged == expected_merged and downsampled == expected_downsampled
    assert 0 < len(expected_downsampled) < len(expected_merged) / 2


def test_fingerprints_of_edge_case_and_equivalent_texts(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "Same  words", "same\nwords"])
    actual = rows(
        fingerprints.compare_texts(docs_df, {"self": "text"}, scale=1),
        "doc_id",
        "fingerprint",
        "near_self",
    )
    assert [len(fingerprint) for _, fingerprint, _ in actual[:5]] == [0, 0, 0, 16, 16]
    assert actual[-1][1] == actual[-2][1]
    assert {similarity for *_, similarity in actual} == {1}


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf_or_shuffle(
    spark, sample_data
):
    assert rows(fingerprints.compare_texts(documents(spark, []), {})) == []
    result_df = fingerprints.compare_texts(
        spark.read.parquet(str(sample_data / "sf0.001/documents.parquet")), {}
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_texts_too_short_to_sketch_match_only_exact_duplicates(spark):
    other_texts = ["hello world", "quarterly revenue rose by nine percent", None]
    pairs_df = create_df(
        spark,
        PAIRS_SCHEMA,
        [(i, "hello world", other) for i, other in enumerate(other_texts)],
    )
    result_df = fingerprints.compare_texts(pairs_df, {"other": "other"}, scale=1 << 40)
    assert rows(result_df, "pair", "near_other", "contained_in_other") == [
        (0, 1, 1),
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_precomputed_fingerprints_can_replace_text_columns_with_same_results(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(5), 300),
        generate_text(Random(5), 400),
    ]
    pairs_df = create_df(
        spark, PAIRS_SCHEMA, [(i, text, texts[i - 1]) for i, text in enumerate(texts)]
    )
    fingerprints_df = fingerprints.with_fingerprints(
        pairs_df, {"text": "text", "other": "other"}
    )
    assert fingerprints_df.columns == pairs_df.columns
    columns = (
        "pair",
        "fingerprint",
        "other_fingerprint",
        "near_other",
        "contained_in_other",
    )
    expected_df = fingerprints.compare_texts(pairs_df, {"other": "other"})
    assert rows(
        fingerprints.compare_fingerprints(fingerprints_df, "text", {"other": "other"}),
        *columns,
    ) == rows(expected_df, *columns)
