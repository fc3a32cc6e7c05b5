"""Word-level language identification with a linear-chain conditional random field.

A word's features are its character n-grams, its prefixes and suffixes, the word itself, and its language in the
lexicon. Learned transitions use context to disambiguate words shared by several languages. Labels exist only at
document level, so training splices runs of words from documents in different languages into code-switched sequences.
The runs are hash-partitioned into shards, each shard is fitted in a task, and the weights are averaged (Mann et al.,
"Efficient Large-Scale Distributed Training of Conditional Maximum Entropy Models", 2009).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from windrow.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    map_texts,
    mix64,
    offsets_to_segment_ids,
    split_words,
    to_utf8_buffers,
)
from windrow.llm.crf import forward_backward
from windrow.workspace import materialize

UNDETERMINED = "und"
MAX_DOCUMENTS = 4000
RUNS_PER_SHARD = 4096
RUN_WORDS = 16
RUNS_PER_SEQUENCE = 3
SEQUENCES_PER_STEP = 64
EPOCHS = 2
MIN_STEPS = 60
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.4
MAX_NGRAM_LENGTH = 4
MIN_LEXICON_COUNT = 3
HASH_BITS = 17
# Approximate limit on (bytes of text * number of languages) that a task scores at once.
SLICE_CELLS = 12 << 20
PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, start bigint, end bigint>>"


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language classifier. ``weights`` has one row per language and one column per hashed feature."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_language: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a pair of arrays, word indices and hashed feature indices, for each feature type."""
        data, _ = to_utf8_buffers(pc.binary_join_element_wise(" ", words, " ", ""))
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        word_indices = offsets_to_segment_ids(offsets)
        feature_groups = []
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        # N-grams that include a padding space serve as the word's prefix and suffix features.
        for shift in range(MAX_NGRAM_LENGTH):
            ngram_hashes = (ngram_hashes[:-1] + code_points[shift:]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            is_within_word = word_indices[shift:] == word_indices[: len(ngram_hashes)]
            feature_groups.append(
                (word_indices[shift:][is_within_word], ngram_hashes[is_within_word])
            )
        char_positions = (np.arange(len(code_points)) - offsets[word_indices]).astype(
            np.uint64
        )
        lexicon_indices = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        feature_groups.append(
            (
                np.arange(len(words)),
                np.add.reduceat(
                    mix64(code_points + (char_positions << np.uint64(32))), offsets[:-1]
                ),
            )
        )
        feature_groups.append(
            (
                np.flatnonzero(lexicon_indices >= 0),
                mix64(
                    self.lexicon_language[lexicon_indices[lexicon_indices >= 0]].astype(
                        np.uint64
                    )
                ),
            )
        )
        return [
            (indices, (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64))
            for indices, hashes in feature_groups
        ]

    def word_scores(
        self, features: list[tuple[np.ndarray, np.ndarray]], n_words: int
    ) -> np.ndarray:
        columns = [
            sum(
                np.bincount(word_indices, row[feature_indices], n_words)
                for word_indices, feature_indices in features
            )
            for row in self.weights
        ]
        return np.stack(columns, axis=1).astype(np.float32)

    def __call__(self, texts: pa.Array) -> list[Sequence]:
        words = _extract_alphabetic_words(texts)
        if not self.languages or not len(words.index):
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, [])]
        scores = self.word_scores(self.features(words.distinct), len(words.distinct))
        marginals, _ = forward_backward(
            scores.take(words.index, axis=0), self.transitions, words.bounds
        )
        text_indices = offsets_to_segment_ids(words.bounds)
        n_words = np.diff(words.bounds)
        lang_fractions = np.stack(
            [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
        ) / np.maximum(n_words, 1)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        predicted = np.where(
            n_words > 0, lang_fractions.argmax(axis=0), len(self.languages)
        )
        return [
            lang_names.take(predicted),
            lang_fractions.max(axis=0).clip(0, 1),
            _labels_to_spans(marginals.argmax(axis=1), words.bounds, lang_names),
        ]


def train(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    doc_id: str = "doc_id",
    max_documents: int = MAX_DOCUMENTS,
    shard_runs: int = RUNS_PER_SHARD,
) -> LanguageModel:
    """Train on every word of about ``max_documents`` labelled rows, sampled by hash and balanced across languages.

    Duplicate rows and duplicate runs of words count once. Each task holds about ``shard_runs`` runs, regardless of
    text length. With no training data, the model always predicts ``und``.
    """
    runs = materialize(_sample_runs(docs, text, lang, doc_id, max_documents))
    languages, n_runs = runs.agg(sort_array(collect_set("lang")), count("*")).first()
    labelled = runs.select(
        "words",
        (array_position(lit(languages or [""]), col("lang")) - 1).alias("label"),
    )
    lexicon = _build_lexicon(labelled)
    params_per_lang = (1 << HASH_BITS) + len(languages)

    def build_model(parameters: np.ndarray) -> LanguageModel:
        return LanguageModel(
            languages,
            *lexicon,
            *np.hsplit(parameters.reshape(-1, params_per_lang), [1 << HASH_BITS]),
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        parameters = np.zeros(len(languages) * params_per_lang)
        shard = shard.sort_by("draw")
        _fit(
            build_model(parameters),
            shard["words"].combine_chunks(),
            shard["label"].to_numpy(),
        )
        return pa.table(
            {
                "at": np.flatnonzero(parameters),
                "share": parameters[parameters != 0] * len(shard) / n_runs,
            }
        )

    hashed_runs = labelled.withColumn("draw", xxhash64("words", "label"))
    weighted_params = hashed_runs.groupBy(
        pmod("draw", lit(n_runs // shard_runs + 1))
    ).applyInArrow(fit_shard, "at long, share double")
    averaged_params = weighted_params.groupBy("at").sum("share").toArrow()
    parameters = np.zeros(len(languages) * params_per_lang)
    parameters[averaged_params[0].to_numpy()] = averaged_params[1].to_numpy()
    return build_model(parameters)


def detect_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Label each word's language, and add ``lang_pred``, ``score`` and the ``spans`` of same-language words.

    ``lang_pred`` is the language with the highest expected fraction of words, and ``score`` is that fraction. Ties are
    broken alphabetically. Only words containing a letter are counted, indexed from 0. A null text, or one with no such
    words, gets ``und`` with score 0. Duplicate rows get identical results. Long texts are not split, so memory use is
    proportional to word count.
    """
    return map_texts(
        docs,
        text,
        model,
        PREDICTION_SCHEMA,
        keep,
        SLICE_CELLS // max(len(model.languages), 4),
    )


def _extract_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, string.punctuation.encode())
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return words._replace(distinct=pc.utf8_lower(words.distinct)).where(has_letter)


def _labels_to_spans(
    labels: np.ndarray, text_offsets: np.ndarray, lang_names: pa.Array
) -> pa.ListArray:
    span_offsets = np.union1d(text_offsets, np.flatnonzero(np.diff(labels)) + 1)
    text_starts = text_offsets[
        np.searchsorted(text_offsets, span_offsets[:-1], "right") - 1
    ]
    fields = [
        lang_names.take(labels[span_offsets[:-1]]),
        span_offsets[:-1] - text_starts,
        span_offsets[1:] - text_starts,
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(span_offsets, text_offsets).astype(np.int32), spans
    )


def _sample_runs(
    docs: DataFrame, text: str, lang: str, doc_id: str, max_documents: int
) -> DataFrame:
    """Sample documents and split each into consecutive runs of ``words``, deduplicated per ``lang``."""

    def split_into_runs(texts: pa.Array) -> list[pa.ListArray]:
        words = _extract_alphabetic_words(texts)
        run_starts = np.flatnonzero(
            (
                np.arange(len(words.index))
                - words.bounds[offsets_to_segment_ids(words.bounds)]
            )
            % RUN_WORDS
            == 0
        )
        run_offsets = np.append(run_starts, len(words.index)).astype(np.int32)
        runs = pa.ListArray.from_arrays(run_offsets, words.distinct.take(words.index))
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(run_starts, words.bounds).astype(np.int32), runs
            )
        ]

    uniform_hash = shiftrightunsigned(xxhash64(doc_id, text), 11) / (1 << 53)
    hashed_docs = docs.select(
        col(lang).cast("string").alias("lang"),
        col(text).alias("text"),
        uniform_hash.alias("draw"),
    )
    lang_counts = hashed_docs.where("lang is not null").groupBy("lang").count()
    top_lang_counts = (
        lang_counts.orderBy(desc("count"), "lang").limit(max_documents).toArrow()
    )
    # A row's uniform hash times its language's row count approximates its rank within that language.
    ranked = hashed_docs.join(
        broadcast(
            docs.sparkSession.createDataFrame(top_lang_counts, lang_counts.schema)
        ),
        "lang",
    )
    ranked = ranked.withColumn("rank", col("draw") * col("count"))
    sampled = ranked.where(
        col("rank") <= max_documents / max(top_lang_counts.num_rows, 1)
    )
    runs = map_texts(
        sampled, "text", split_into_runs, "runs array<array<string>>", ["lang"]
    )
    return runs.select("lang", explode("runs").alias("words")).distinct()


def _build_lexicon(runs: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the words that are frequent in at least one language, and each word's most frequent ``label``."""
    counts = (
        runs.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    frequent_words = counts.where(col("count") >= MIN_LEXICON_COUNT).groupBy("word")
    entries = frequent_words.agg(
        max_by("label", struct("count", -col("label")))
    ).toArrow()
    return entries[0].combine_chunks(), entries[1].to_numpy()


def _fit(model: LanguageModel, runs: pa.ListArray, labels: np.ndarray) -> None:
    """Fit the model in place with AdaGrad, maximizing the likelihood of runs spliced in random order."""
    rng = np.random.default_rng(0)
    runs_per_step = SEQUENCES_PER_STEP * RUNS_PER_SEQUENCE
    n_steps = max(MIN_STEPS, EPOCHS * len(runs) // runs_per_step)
    shuffled_indices = np.concatenate(
        [
            rng.permutation(len(runs))
            for _ in range(n_steps * runs_per_step // len(runs) + 1)
        ]
    )
    weight_grad_sq_sum = np.full_like(model.weights, 1.0)
    transition_grad_sq_sum = np.full_like(model.transitions, 1.0)
    for batch_indices in shuffled_indices[: n_steps * runs_per_step].reshape(
        n_steps, -1
    ):
        batch = runs.take(batch_indices)
        words = batch.flatten()
        run_offsets = batch.offsets.to_numpy()
        targets = np.eye(len(model.languages))[
            labels[batch_indices][offsets_to_segment_ids(run_offsets)]
        ]
        sequence_offsets = run_offsets[::RUNS_PER_SEQUENCE]
        features = model.features(words)
        marginals, expected_transitions = forward_backward(
            model.word_scores(features, len(words)), model.transitions, sequence_offsets
        )

        non_start_indices = np.delete(np.arange(len(words)), sequence_offsets[:-1])
        transition_grad = (
            targets[non_start_indices - 1].T @ targets[non_start_indices]
            - expected_transitions
        )
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] += (
            TRANSITION_LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
        word_indices, feature_indices = map(np.concatenate, zip(*features, strict=True))
        active_features, inverse_indices = np.unique(
            feature_indices, return_inverse=True
        )
        weight_grad = np.stack(
            [
                np.bincount(inverse_indices, row[word_indices])
                for row in (targets - marginals).T
            ]
        )
        weight_grad_sq_sum[:, active_features] += weight_grad**2
        model.weights[:, active_features] += (
            LEARNING_RATE
            * weight_grad
            / np.sqrt(weight_grad_sq_sum[:, active_features])
        )
