"""Tests for the suffix automaton and license detection."""

import tomllib
from random import Random

import pyarrow as pa

from tests.comparing import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from windrow.llm import jobs, licenses
from windrow.llm.suffix_automaton import SuffixAutomaton

TEMPLATES = tomllib.loads(licenses.LICENSES_FILE.read_text(encoding="utf-8"))[
    "templates"
]
NAME_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def test_matching_statistics_match_brute_force():
    rng = Random(1)
    for _ in range(200):
        *sequences, text = (
            bytes(rng.choices(range(3), k=rng.randint(1, 14))) for _ in range(5)
        )
        automaton = SuffixAutomaton(sequences)
        for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
            assert length == max(
                n
                for n in range(end + 1)
                if any(text[end - n : end] in seq for seq in sequences)
            )
            positions = [
                (seq_idx, pos)
                for seq_idx, seq in enumerate(sequences)
                for pos in range(1, len(seq) + 1)
            ]
            expected_ends = [
                (seq_idx, pos)
                for seq_idx, pos in positions
                if sequences[seq_idx][:pos].endswith(text[end - length : end])
            ]
            assert not length or sorted(automaton.ends[state]) == expected_ends


def test_detects_license_names_as_consecutive_words(spark):
    rng = Random(2)
    words = "MIT mit License license licensé Apache general PUBLIC GNU the under licensed".split()
    separators = [" ", " ", "-", "\n", "_", " ", "7"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(size % 50))
        for size in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "mit",
        "license",
        "mit license " * 5000,
        *(template for templates in TEMPLATES.values() for template in templates),
    ]
    actual = rows(licenses.scan(documents(spark, texts)), *NAME_COLUMNS)
    assert actual == [
        (doc_id, *brute_force.match_license_names(text))
        for doc_id, text in enumerate(texts)
    ]


def test_sample_data_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    docs = rows(jobs.read_table(spark, data_dir, "documents"), "doc_id", "text")
    actual = rows(jobs.license_findings(spark, data_dir), *NAME_COLUMNS)
    assert actual == [
        (doc_id, *brute_force.match_license_names(text)) for doc_id, text in docs
    ]
    assert any(n_base for _, _, n_base, *_ in actual)


def test_matches_are_chained_across_edits_but_not_out_of_order(spark):
    words = TEMPLATES["bsd"][0].split()
    edited_text = " ".join([*words[:20], "Example Works", *words[22:40], *words[43:]])
    reordered_text = " ".join(
        " ".join(words[i : i + 6]) for i in range(len(words) - 6, 0, -6)
    )
    texts = [
        f"{generate_text(Random(3), 50)} {edited_text} the end",
        reordered_text,
        TEMPLATES["lgpl"][0],
        None,
        "CC BY-NC 4.0",
    ]
    actual = rows(
        licenses.scan(documents(spark, texts)), "doc_id", "labels", "score", "spans"
    )
    assert [labels for _, labels, *_ in actual] == [
        "bsd",
        "",
        "gpl,lgpl",
        "",
        "cc-by-nc",
    ]
    assert 0.85 < actual[0][2] < 1 and 0 < actual[1][2] < 0.5 and actual[3][2] == 0
    assert [(span["label"], span["start"]) for span in actual[0][3] + actual[2][3]] == [
        ("bsd", 50),
        ("lgpl", 0),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert rows(licenses.scan(documents(spark, []))) == []
    assert rows(
        licenses.scan(documents(spark, [None])), "n_words", "first_word", "labels"
    ) == [(0, None, "")]


def test_overlapping_templates_with_equal_coverage_resolve_to_earliest_match():
    matcher = licenses.LicenseMatcher(
        {}, {"later": ["two three four five"], "sooner": ["one two three four"]}
    )
    *_, spans = matcher(pa.array(["one two three four five"]))
    assert [label for label, *_ in spans[0]] == ["sooner"]
