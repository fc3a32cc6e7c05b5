"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

import math
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.builders import create_df
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from windrow.llm import jobs, toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    rng = Random(1)
    insults = ["idiot", "scum", "loser", *(generate_text(rng, 1) for _ in range(150))]
    identity_terms = rng.choices(["gay", "muslim"], k=150)
    sampled_insults = rng.choices(insults, [150] * 3 + [1] * 150, k=150)
    toxic_texts = [
        f"{generate_text(rng, 6)}. You {term} {insult}."
        for term, insult in zip(identity_terms, sampled_insults)
    ]
    benign_texts = [
        f"{generate_text(rng, 6)}. You are my {rng.choice(['tall', 'christian'])} friend."
        for _ in range(450)
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(600)]
    edge_case_labels = [(0, 0), (1, 1), (None, 1), (200, None), (201, 7), (9999, 1)]
    return documents(spark, toxic_texts + benign_texts), create_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train(*biased)


def scores(spark, model, texts):
    return [
        score
        for _, score in rows(
            toxicity.score(documents(spark, texts), model), "doc_id", "score"
        )
    ]


def test_identity_term_swapping_removes_false_positives_and_keeps_true_positives(
    spark, biased, model
):
    texts = [
        "I am gay.",
        "My Muslim neighbour bakes.",
        "I am straight.",
        "You gay idiot!",
        "What a “LOSER”",
    ]
    baseline_scores = scores(
        spark, toxicity.train(*biased, counterfactual_weight=0), texts
    )
    debiased_scores = scores(spark, model, texts)
    assert min(baseline_scores[:2]) > 0.5 > baseline_scores[2]
    assert [score >= 0.5 for score in debiased_scores] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert debiased_scores[0] == pytest.approx(debiased_scores[2], abs=0.02)


def test_identity_term_without_counterpart_is_not_swapped():
    texts = pa.array(["A deaf man", "Deaf"])
    expected_pairs = [["a deaf man", "a deaf woman"]] * toxicity.SWAPS_PER_SENTENCE
    assert toxicity._IdentityTermSwapper(["deaf", "man woman"])(texts).to_pylist() == [
        expected_pairs,
        [],
    ]
    assert toxicity._IdentityTermSwapper(["deaf Deaf"])(texts).to_pylist() == [[], []]


def test_drop_toxic_keeps_edge_case_texts_and_does_not_truncate_long_texts(
    spark, model
):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "fine day " * 50_000 + "scum"]
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id", "text", "Score") == [
        (doc_id, text, "own") for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]


def test_handles_empty_labels_and_documents(spark, biased):
    untrained_model = toxicity.train(biased[0], create_df(spark, LABELS_SCHEMA, []))
    assert 0 < scores(spark, untrained_model, ["idiot"])[0] < 0.5
    assert scores(spark, untrained_model, []) == []


def test_precision_and_recall_on_held_out_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    predictions_df = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = (
        predictions_df.where("held_out")
        .agg(*map(F.sum, [expr("toxic * predicted"), "predicted", "toxic"]))
        .first()
    )
    assert (
        true_positives > 0.95 * predicted_positives
        and true_positives > 0.88 * actual_positives
    )


def test_fitted_weights_are_local_minimum_of_reference_loss():
    rng = Random(3)
    features = [rng.sample(range(4), rng.randrange(3)) for _ in range(60)]
    examples = [
        {
            "present": indices,
            "length": 0.0,
            "count": 1,
            "toxic": int(rng.random() < 0.1 + 0.4 * len(indices)),
        }
        for indices in features
    ]
    counterfactual_pairs = [{"original": [0, 2], "swapped": [1, 2], "count": 3}]

    def loss(*params):
        *weights, bias = params
        logits = [
            (bias + sum(weights[i] for i in example["present"]), example["toxic"])
            for example in examples
        ] + [(bias, 0)]
        elastic_net = sum(
            toxicity.SPARSITY * weight + toxicity.RIDGE * weight**2 / 2
            for weight in weights
        )
        counterfactual_penalty = 3 * (weights[0] - weights[1]) ** 2
        return (
            sum(math.log1p(math.exp(logit)) - label * logit for logit, label in logits)
            + counterfactual_penalty
            + elastic_net
        )

    weights, _, bias = toxicity._fit(
        *map(pa.Table.from_pylist, (examples, counterfactual_pairs)),
        np.full(4, 3.0),
        1.0,
    )
    fitted_params = np.append(weights, bias)
    assert weights.min() > 0
    assert all(
        loss(*fitted_params) < loss(*fitted_params + step)
        for step in 0.02 * np.vstack([np.eye(5), -np.eye(5)])
    )


def test_training_uses_all_counterfactual_pairs_from_sampled_examples(
    spark, monkeypatch
):
    insults = ["idiot", "scum", "loser", "creep", "moron", "twit"]
    fit_args = []
    toxic_text = ". ".join(
        f"gay {' '.join(words)}"
        for size in (2, 3, 4)
        for words in combinations(insults, size)
    )
    docs = documents(
        spark, [f"{doc_id} {toxic_text * (doc_id % 2)}" for doc_id in range(20)]
    )
    monkeypatch.setattr(
        toxicity, "_fit", lambda *args: fit_args.extend(args) or (None, 0, 0)
    )
    toxicity.train(
        docs,
        create_df(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(20)]),
        max_examples=20,
    )
    assert fit_args[1].num_rows == 50
