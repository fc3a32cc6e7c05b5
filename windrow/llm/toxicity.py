"""A toxicity classifier trained to be invariant to the identity group that a sentence mentions.

The model is a logistic regression on a text's words, word prefixes and length. Length is a feature because long texts
are more likely to contain an ambiguous word by chance. Word weights are non-negative, so friendly words cannot offset
an insult. Labelled data tends to mention some groups mostly in abusive texts, so a naive classifier flags "I am gay".
To prevent this, every labelled sentence with an identity term is paired with counterfactuals that name other groups,
and training penalises the difference between their logits (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    inline,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from windrow.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    map_batches,
    map_texts,
    offsets_to_segment_ids,
    slice_batches,
    sorted_distinct,
    split_words,
)
from windrow.llm.columns import text_or_empty, unique_column_name
from windrow.workspace import broadcast_if_small, materialize

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
# Cap on a feature's count per text. Each distinct word with the feature adds one.
SATURATION = 4
# Distinct word count at which the length feature starts to have a noticeable effect.
USUAL_LENGTH = 200
# Critical value of the likelihood-ratio test for feature selection (p = 0.001).
MIN_EVIDENCE = 10.83
SPARSITY = 0.05
RIDGE = 0.02
STEPS = 600
SWAPS_PER_SENTENCE = 4
SENTENCE_END = re.compile(r"[.!?\n]+")

# Identity terms. Terms on the same line are interchangeable.
IDENTITY_TERMS = (
    "gay lesbian bisexual queer straight heterosexual homosexual transgender trans nonbinary",
    "black white asian hispanic latino latina african european american mexican indian chinese arab indigenous",
    "muslim jewish christian catholic protestant hindu buddhist sikh atheist",
    "muslims jews christians catholics hindus buddhists sikhs atheists gays lesbians asians arabs immigrants refugees",
    "blind deaf disabled autistic elderly young",
    "woman man girl boy female male",
    "women men girls boys",
)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression with one weight per feature: a word prefix, or a whole word followed by a space."""

    features: pa.Array
    weights: np.ndarray
    length_weight: float
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        feature_ids, log_length = _vectorize_texts(texts, self.features)
        return _sigmoid(
            self.bias
            + _SparseCountMatrix(feature_ids).times(self.weights)
            - self.length_weight * log_length
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` labelled documents, sampled by id hash.

    Null ids and labels other than 0 and 1 are ignored. Identical texts are deduplicated, and conflicting labels resolve
    to toxic. If an id has several texts, the lexicographically smallest is used. The sample size is the only limit: all
    counterfactual pairs and all significant features are used. With no labels, every text scores below the threshold.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, doc_id, text, label, max_examples)
    )
    selected_features = _select_toxic_features(examples)
    features = selected_features["feature"].combine_chunks()
    swapper = _IdentityTermSwapper(identity_terms)

    def featurize(texts: pa.Array) -> list[pa.Array]:
        pairs = swapper(texts)
        sentence_features, _ = _vectorize_texts(pairs.flatten().flatten(), features)
        pair_features = pa.StructArray.from_arrays(
            [sentence_features[0::2], sentence_features[1::2]], ["original", "swapped"]
        )
        return [
            *_vectorize_texts(texts, features),
            pa.ListArray.from_arrays(pairs.offsets, pair_features),
        ]

    schema = "present array<int>, length double, pairs array<struct<original array<int>, swapped array<int>>>"
    featurized_df = materialize(
        map_texts(examples, "text", featurize, schema, ["toxic"])
    )
    example_counts = featurized_df.groupBy("toxic", "present", "length").count()
    pair_counts = (
        featurized_df.select(inline("pairs"))
        .where("original != swapped")
        .groupBy("original", "swapped")
        .count()
    )
    example_counts, pair_counts = (
        df.orderBy(*df.columns).toArrow() for df in (example_counts, pair_counts)
    )
    return ToxicityModel(
        features,
        *_fit(
            example_counts,
            pair_counts,
            selected_features["log_ratio"].to_numpy(),
            counterfactual_weight,
        ),
    )


def score(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] for each full text, and ``predicted``, which is 1 if the score is at least 0.5.

    Null and empty texts get the model's lowest score. Rows are scored independently, so duplicates get equal scores.
    Memory use grows with word count, which matters for very long texts.
    """
    scored_df = map_texts(
        docs, text, lambda texts: [model.scores(texts)], "score double", keep
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Filter out the rows that ``score`` predicts to be toxic, leaving the rest unchanged."""
    score_col = unique_column_name(docs, "score")
    scored_df = map_texts(
        docs, text, lambda texts: [model.scores(texts)], f"{score_col} double"
    )
    return scored_df.where(col(score_col) < THRESHOLD).drop(score_col)


class _IdentityTermSwapper:
    """Builds counterfactual sentence pairs by swapping identity terms. Terms with no alternative are not swapped."""

    def __init__(self, identity_terms: Sequence[str]) -> None:
        categories = [
            category
            for line in identity_terms
            if len(set(category := line.lower().split())) > 1
        ]
        self.others = {
            term: [other for other in category if other != term]
            for category in categories
            for term in category
        }
        self.term = re.compile(rf"\b(?:{'|'.join(map(re.escape, self.others))})\b")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        is_candidate = pc.match_substring_regex(
            texts, "|".join(map(re.escape, self.others)), ignore_case=True
        )
        candidates = pc.if_else(is_candidate, texts, "").to_pylist()
        return pa.array(
            [self._pairs(text.lower()) for text in candidates],
            pa.list_(pa.list_(pa.string(), 2)),
        )

    def _pairs(self, text: str) -> list[tuple[str, str]]:
        sentences = (
            filter(self.term.search, dict.fromkeys(SENTENCE_END.split(text)))
            if self.others
            else []
        )
        return [
            (sentence, self._swapped(sentence, swap_idx))
            for sentence in sentences
            for swap_idx in range(SWAPS_PER_SENTENCE)
        ]

    def _swapped(self, sentence: str, swap_idx: int) -> str:
        seed = zlib.crc32(sentence.encode()) + swap_idx
        return self.term.sub(
            lambda match: self.others[match[0]][seed % len(self.others[match[0]])],
            sentence,
        )


class _SparseCountMatrix:
    """A sparse count matrix in coordinate (COO) format, built from one list of column indices per row."""

    def __init__(self, index_lists: pa.Array | pa.ChunkedArray) -> None:
        self.n_rows = len(index_lists)
        self.rows = pc.list_parent_indices(index_lists).to_numpy()
        self.columns = pc.list_flatten(index_lists).to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n_rows)

    def column_sums(self, row_values: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, row_values[self.rows], n_columns)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str,
    text: str,
    label: str,
    max_examples: int,
) -> DataFrame:
    parsed_labels = labels.select(
        col(doc_id).alias("id"), col(label).try_cast("int").alias("toxic")
    )
    valid_labels = (
        parsed_labels.where("id is not null and toxic in (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = valid_labels.join(
        docs.select(col(doc_id).alias("id")).distinct(), "id"
    )
    sampled_labels = broadcast_if_small(
        matched_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    )
    labelled_docs = docs.select(
        col(doc_id).alias("id"), text_or_empty(text).alias("text")
    ).join(sampled_labels, "id")
    deduplicated_docs = labelled_docs.groupBy("id", "toxic").agg(
        F.min("text").alias("text")
    )
    return (
        deduplicated_docs.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select("toxic", "text")
    )


def _find_feature_occurrences(
    texts: pa.Array, features: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the features (all that occur, if none are given), their occurrences, and each text's distinct word count.

    Each occurrence packs the text index into the high 32 bits and the feature index into the low 32 bits.
    Occurrences are sorted in ascending order.
    """
    words = split_words(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7f]", " "),
        ASCII_NON_ALPHANUMERIC,
    )
    full_words = pc.binary_join_element_wise(pc.utf8_lower(words.distinct), "", " ")
    candidates = pa.concat_arrays(
        [
            *(
                pc.utf8_slice_codeunits(full_words, 0, length)
                for length in PREFIX_LENGTHS
            ),
            full_words,
        ]
    )
    features = pc.unique(candidates) if features is None else features
    word_features = (
        pc.index_in(candidates, features)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(PREFIX_LENGTHS) + 1, len(full_words))
    )
    word_features = np.where(
        np.diff(word_features, axis=0, prepend=-1) == 0, -1, word_features
    )
    text_idx, word_idx = np.divmod(
        sorted_distinct((offsets_to_segment_ids(words.bounds) << 32) | words.index),
        1 << 32,
    )
    has_feature = (word_features >= 0).any(axis=0)[word_idx]
    feature_idx = word_features[:, word_idx[has_feature]]
    occurrences = np.sort(
        ((text_idx[has_feature] << 32) | feature_idx)[feature_idx >= 0]
    )
    return features, occurrences, np.bincount(text_idx, minlength=len(texts))


def _vectorize_texts(
    texts: pa.Array, features: pa.Array
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's feature indices, repeated up to ``SATURATION`` times, and its log-scaled length."""
    _, occurrences, n_words = _find_feature_occurrences(texts, features)
    capped = occurrences[
        np.arange(len(occurrences)) - np.searchsorted(occurrences, occurrences)
        < SATURATION
    ]
    offsets = np.searchsorted(capped >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, capped.astype(np.int32)), np.log1p(
        n_words / USUAL_LENGTH
    )


def _select_toxic_features(examples: DataFrame) -> pa.Table:
    """Select features significantly more frequent in toxic than in clean texts, with the ``log_ratio`` of the rates."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features, occurrences, _ = _find_feature_occurrences(batch["text"])
            text_idx, feature_idx = np.divmod(sorted_distinct(occurrences), 1 << 32)
            is_toxic = batch["toxic"].to_numpy()[text_idx] == 1
            counts = [
                np.bincount(feature_idx[mask], minlength=len(features))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [features, *counts], names=["feature", "toxic", "clean"]
            )

    n_toxic, n_clean = examples.agg(
        count_if(col("toxic") == 1), count_if(col("toxic") == 0)
    ).first()
    counts = map_batches(
        examples, count_features, "feature string, toxic bigint, clean bigint"
    ).groupBy("feature")
    toxic, clean = F.sum("toxic"), F.sum("clean")
    split_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(lit(n_toxic), lit(n_clean))
    )
    log_ratio = log((toxic + 0.5) / (n_toxic + 1)) - log((clean + 2) / (n_clean + 1))
    feature_stats = counts.agg(
        g_statistic.alias("evidence"), log_ratio.alias("log_ratio")
    )
    selected_features = feature_stats.where(
        (col("evidence") >= MIN_EVIDENCE) & (col("log_ratio") > 0)
    )
    return selected_features.orderBy(desc("evidence"), "feature").toArrow()


def _log_likelihood(*counts: Column) -> Column:
    return sum(
        when(count > 0, count * log(try_divide(count, sum(counts)))).otherwise(0)
        for count in counts
    )


def _fit(
    example_counts: pa.Table,
    pair_counts: pa.Table,
    log_ratios: np.ndarray,
    counterfactual_weight: float,
) -> tuple:
    """Minimise log loss, squared counterfactual logit differences and an elastic net penalty with projected Adam.

    All parameters but the bias are constrained to be non-negative. Features with a higher log ratio are regularised
    less, so a rare insult can get a large weight from few examples.
    """
    design_matrix, original, swapped = map(
        _SparseCountMatrix,
        (example_counts["present"], pair_counts["original"], pair_counts["swapped"]),
    )
    toxic, log_length, n_examples = (
        example_counts[name].to_numpy() for name in ("toxic", "length", "count")
    )
    n_features = len(log_ratios)
    n_pairs = pair_counts["count"].to_numpy()
    penalty_scale = (3 / log_ratios) ** 2
    params, first_moment, second_moment = np.zeros((3, n_features + 2))
    weights, length_weight, bias = np.split(params, [n_features, n_features + 1])
    for step in range(STEPS):
        errors = n_examples * (
            _sigmoid(bias + design_matrix.times(weights) - length_weight * log_length)
            - toxic
        )
        pair_errors = (
            2
            * counterfactual_weight
            * n_pairs
            * (original.times(weights) - swapped.times(weights))
        )
        counterfactual_grad = original.column_sums(
            pair_errors, n_features
        ) - swapped.column_sums(pair_errors, n_features)
        weight_grad = (
            design_matrix.column_sums(errors, n_features)
            + counterfactual_grad
            + penalty_scale * (SPARSITY + RIDGE * weights)
        )
        # Treat the empty text as one extra clean example.
        gradient = np.concatenate(
            [
                weight_grad,
                length_weight - errors @ log_length,
                errors.sum() + _sigmoid(bias),
            ]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        params -= (
            0.3 * (1 - step / STEPS) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return weights, length_weight.item(), bias.item()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
