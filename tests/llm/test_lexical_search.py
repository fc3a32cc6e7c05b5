"""Tests for ranked lexical search against brute-force scoring of every document-item pair."""

import math
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from tests.builders import create_df
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, create_docs_df
from windrow.llm import jobs, lexical_search
from windrow.llm.lexical_search import RankingConfig

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs, items, ranking):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_documents = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    expected = []
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in terms(text)
        }
        hits = set()
        for doc_id, term_freqs in doc_term_freqs:
            length_norm = (
                100
                - ranking.b_percent
                + ranking.b_percent * term_freqs.total() * n_documents // n_terms
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + ranking.k1_tenths * length_norm)
                )
                for term in query_terms & set(term_freqs)
            )
            if score > 0 and doc_id is not None:
                hits.add((-score, doc_id))
        top_hits = sorted(hits)[: ranking.depth]
        expected += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("ranking", "block_bytes"),
    [(RankingConfig(), lexical_search.BLOCK_BYTES), (RankingConfig(3, 12, 75), 200)],
)
def test_ranking_matches_brute_force_on_edge_cases_across_block_sizes(
    spark, ranking, block_bytes
):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(1, 60), "ka LO é É -") for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 70,
        generate_text(rng, 150_000, "ka LO é É -"),
        "kaka_LOLO;kaka\x00ǅ",
    ]
    docs = [
        *zip(rng.sample(range(-50, 900), len(texts)), texts),
        (None, texts[1]),
        (1000, "ß"),
        (1000, "ß ß 2"),
    ]
    docs += docs[:3]
    items = [
        *enumerate([texts[0], texts[1], "KAKA kaka", "unknown", *EDGE_CASE_TEXTS]),
        (None, "lolo"),
        (2, "éé"),
        (2, "éé"),
    ]
    result_df = lexical_search.search(
        create_docs_df(spark, docs),
        create_df(spark, ITEMS_SCHEMA, items),
        ranking,
        block_bytes=block_bytes,
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(rows(result_df), brute_force_search(docs, items, ranking))


def test_matches_whole_terms_only_and_supports_custom_item_id(spark):
    docs_df = documents(spark, ["Rain, rain!", "rainbow terrain", "", "ra", "in"])
    items_df = create_df(spark, "name string, query string", [("wet", "RAIN")])
    # Four non-empty documents hold six terms in total, so the first has a length norm of 116 percent.
    # Only one document contains the query term, giving a scaled IDF of 1203.
    expected = 1203 * (2_000_000_000 // (2000 + 20 * 116))
    assert rows(
        lexical_search.search(docs_df, items_df, item_id="name", item_text="query")
    ) == [("wet", 1, 0, expected)]


@pytest.mark.parametrize("scan_bytes", [1, 2, 7, 1000])
def test_terms_are_counted_once_across_scan_boundaries(monkeypatch, scan_bytes):
    monkeypatch.setattr(lexical_search, "SCAN_BYTES", scan_bytes)
    block = lexical_search.compile_items(
        [(0, [b"a", b"aab", "é".encode()])], pa.int64()
    )
    counts = block.count(pa.array([b"a A.aab aaab a", b"", "é éa aab".encode()]))
    assert counts.lengths.tolist() == [5, 0, 3]
    assert list(zip(*counts[1:])) == [(0, 0, 3), (0, 1, 1), (2, 1, 1), (2, 2, 1)]


def test_empty_input_returns_no_rows(spark):
    for texts, items in (
        ([], [(1, "rain")]),
        ([None, "..."], [(1, "rain")]),
        (["rain"], []),
    ):
        assert (
            rows(
                lexical_search.search(
                    documents(spark, texts), create_df(spark, ITEMS_SCHEMA, items)
                )
            )
            == []
        )


def test_sample_benchmark_matches_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        jobs.benchmark_matches(spark, str(data_dir)), "benchmark_matches", data_dir
    )
