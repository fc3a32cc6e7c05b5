"""Tests for near-duplicate detection against brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest

from tests.comparing import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, create_docs_df
from windrow.llm import near_dedup
from windrow.llm.near_dedup import SimilarityConfig


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1, "q x y w")
    return " ".join(words)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    rng = np.random.default_rng(1)
    config = SimilarityConfig()
    shingle_hashes = rng.integers(1 << 63, size=(100, 200), dtype=np.uint64)
    matches = config.signatures(list(shingle_hashes[:, :160])) == config.signatures(
        list(shingle_hashes[:, 40:])
    )
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.02
    )


def test_connected_components_match_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_dedup, "PAIRS_PER_PIVOT_COPY", 64)
    rng = Random(2)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)),
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(40)]
    # Sharing 17 of 20 shingles exactly meets the 85% threshold; 16 of 20 falls below it.
    for n_words in (19, 18):
        words = generate_text(rng, 22).split()
        texts += [" ".join(words), " ".join(words[:n_words])]
    long_text = generate_text(rng, 20_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS ",
        "two",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    rng.shuffle(texts)
    component_ids = brute_force.connected_components(texts, 3, 85)
    expected = [
        (i, len(brute_force.shingles(text, 3)), component_ids[i], component_ids[i] == i)
        for i, text in enumerate(texts)
    ]
    assert (
        rows(
            near_dedup.mark_near_duplicates(
                documents(spark, texts), SimilarityConfig(3, 85)
            )
        )
        == expected
    )


def test_drop_near_duplicates_keeps_min_id_and_handles_null_and_duplicate_ids(spark):
    text = generate_text(Random(3), 100)
    other_text = generate_text(Random(4), 100)
    expected = [
        (None, text),
        (1, text),
        (1, text),
        (2, other_text),
        (4, None),
        (5, None),
    ]
    docs_df = create_docs_df(
        spark,
        [
            *expected,
            (2, f"{text} more"),
            (3, text.upper().replace("É", "é")),
            (3, text),
        ],
    )
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(near_dedup.mark_near_duplicates(documents(spark, []))) == []
