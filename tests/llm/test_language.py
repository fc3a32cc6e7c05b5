"""Tests for the forward-backward algorithm and for language identification on held-out text."""

from dataclasses import replace
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from tests.builders import create_df
from tests.comparing import rows
from tests.llm.corpus import documents, generate_text
from windrow.llm import jobs, language
from windrow.llm.crf import forward_backward

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "sk rø fj en ar",
    "south": "za ll ió en ar",
    "east": "ши ко ва ен ар",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    labelled_rows = [
        (i, f"{generate_text(rng, 8, SYLLABLES[lang])} ok " * 4, lang)
        for i in range(80)
        for lang in SYLLABLES
    ]
    return language.train(
        create_df(
            spark,
            LABELLED_DOCS_SCHEMA,
            [*labelled_rows, (None, None, "west"), (1, "unlabelled", None)],
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 2, 7, 8, 12])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = list(product(range(3), repeat=end - start))
        path_scores = [
            sum(scores[idx] for idx in enumerate(p, start))
            + sum(transitions[t] for t in pairwise(p))
            for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[range(start, end), path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    for actual, expected in zip(
        forward_backward(scores, transitions, bounds), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected)


def test_detects_code_switching_and_labels_shared_words_from_context(spark, model):
    text = "skrø fjsk ok røfj skfj, 12 zall ióza ok llió шико вако"
    ((lang, score, spans),) = rows(
        language.detect_language(documents(spark, [text]), model),
        "lang_pred",
        "score",
        "spans",
    )
    assert [tuple(span.values()) for span in spans] == [
        ("north", 0, 5),
        ("south", 5, 9),
        ("east", 9, 11),
    ]
    assert (lang, score) == ("north", pytest.approx(5 / 11, abs=0.05))


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " 12 -- 😀 ²",
        "ШИКО",
        "zall" * 20_000,
        generate_text(Random(2), 30_000, SYLLABLES["north"]),
    ] * 2
    actual = rows(
        language.detect_language(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in actual] == [
        "und",
        "und",
        "und",
        "east",
        "south",
        "north",
    ] * 2
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert rows(language.detect_language(documents(spark, []), model)) == []
    empty_model = language.train(create_df(spark, LABELLED_DOCS_SCHEMA, []))
    assert rows(
        language.detect_language(documents(spark, ["words"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions_df = jobs.document_languages(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.98
    )


def test_sharded_training_uses_every_word_of_sampled_texts(spark):
    texts = {
        lang: generate_text(Random(4), 3000, syllables)
        for lang, syllables in SYLLABLES.items()
    }
    labelled_df = create_df(
        spark, LABELLED_DOCS_SCHEMA, [(1, text, lang) for lang, text in texts.items()]
    )
    runs = rows(language._sample_runs(labelled_df, "text", "lang", "doc_id", 10))
    assert sorted(word for _, words in runs for word in words) == sorted(
        " ".join(texts.values()).split()
    )
    held_out_texts = pa.array(
        [generate_text(Random(5), 6, syllables) for syllables in SYLLABLES.values()]
    )
    assert language.train(labelled_df, shard_runs=200)(held_out_texts)[
        0
    ].to_pylist() == list(SYLLABLES)


def test_language_ties_break_alphabetically(model):
    zero_weight_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    assert zero_weight_model(pa.array(["word"]))[0].to_pylist() == ["east"]
