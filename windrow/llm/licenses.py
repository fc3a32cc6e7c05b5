"""Detect license names and license notices in texts.

All names and templates are compiled into one word-level suffix automaton. Streaming a text through it yields, at each
word, the longest template substring ending there. Long matches that appear in the same order in the text and a template
are chained, so a notice is detected even if a name was filled in or a clause reworded. No shuffle is required.
"""

from __future__ import annotations

import tomllib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windrow.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    map_texts,
    split_words,
)
from windrow.llm.suffix_automaton import SuffixAutomaton

LICENSES_FILE = Path(__file__).parent / "resources" / "licenses.toml"
MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 24
MIN_COVERAGE = 0.7
# Templates this short differ from similar ones by only a word or two, so they must match in full.
SHORT_TEMPLATE_WORDS = 12
FINDINGS_SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "score double, spans array<struct<label string, start bigint, end bigint, coverage double>>"
)


class MatchChain(NamedTuple):
    """An ordered sequence of matches against one template, spanning words ``start`` to ``end`` of a text."""

    covered: int
    start: int
    end: int
    template: int
    template_end: int


class LicenseMatcher:
    """Match texts against ``phrases`` (phrase to label) and ``templates`` (label to template texts)."""

    def __init__(
        self, phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]]
    ) -> None:
        patterns = [
            *phrases.items(),
            *((text, label) for label, texts in templates.items() for text in texts),
        ]
        words = split_words(
            pa.array([text for text, _ in patterns], pa.string()),
            ASCII_NON_ALPHANUMERIC,
        )
        self.vocabulary = words.distinct
        self.labels = [label for _, label in patterns]
        self.lengths = np.diff(words.bounds).tolist()
        self.word_pairs = pa.array(_encode_bigrams(words.index))
        if min(self.lengths, default=2) < 2:
            raise ValueError("Every phrase and template needs at least two words.")
        self.automaton = SuffixAutomaton(
            [tokens.tolist() for tokens in np.split(words.index, words.bounds[1:-1])]
        )
        self.phrases_at = [
            [idx for idx in suffixes if idx < len(phrases)]
            for suffixes in self.automaton.whole_suffixes
        ]

    @classmethod
    def from_file(cls, path: str | Path = LICENSES_FILE) -> LicenseMatcher:
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def __call__(self, texts: pa.Array) -> list[Sequence]:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        phrase_hits = defaultdict(list)
        matches = defaultdict(list)
        for text_idx, start, tokens in self._promising_runs(words):
            match_stats = list(self.automaton.matching_statistics(tokens))
            next_lengths = [length for _, length in match_stats[1:]] + [0]
            for end, ((state, length), next_length) in enumerate(
                zip(match_stats, next_lengths, strict=True), start + 1
            ):
                for phrase in self.phrases_at[state]:
                    if self.lengths[phrase] <= length:
                        phrase_hits[text_idx].append(
                            (end - self.lengths[phrase], self.labels[phrase])
                        )
                if next_length <= length:
                    matches[text_idx] += [
                        MatchChain(length, end - length, end, template, template_end)
                        for template, template_end in self.automaton.ends[state]
                        if length >= MIN_MATCH_WORDS or length == self.lengths[template]
                    ]
        findings = [
            self._findings(phrase_hits[text_idx], matches[text_idx])
            for text_idx in range(len(texts))
        ]
        return [np.diff(words.bounds), *zip(*findings, strict=True)]

    def _promising_runs(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, start position and tokens of each candidate run, i.e. each run of known bigrams."""
        tokens = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.index]
        )
        is_known_bigram = np.zeros(len(tokens) + 1, bool)
        is_known_bigram[1:-1] = pc.is_in(
            _encode_bigrams(tokens), self.word_pairs
        ).to_numpy(zero_copy_only=False)
        is_known_bigram[words.bounds] = False
        starts, ends = np.flatnonzero(np.diff(is_known_bigram)).reshape(-1, 2).T
        # A two-word run is a candidate only if it is a complete phrase or template.
        bigram_patterns = self.word_pairs.to_numpy()[
            (np.cumsum(self.lengths) - 2)[np.equal(self.lengths, 2)]
        ]
        is_candidate = (ends - starts > 1) | np.isin(
            (tokens[starts].astype(np.int64) << 32) | tokens[ends], bigram_patterns
        )
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        for text_idx, start, end in zip(
            np.searchsorted(words.bounds, starts, "right") - 1,
            starts,
            ends,
            strict=True,
        ):
            yield int(text_idx), int(start - words.bounds[text_idx]), tokens[
                start : end + 1
            ].tolist()

    def _findings(
        self, phrase_hits: list[tuple[int, str]], matches: list[MatchChain]
    ) -> tuple:
        chains = _chain_matches(matches)
        valid_chains = [
            chain for chain in chains if self._coverage(chain) >= self._needed(chain)
        ]
        ranked_chains = sorted(
            valid_chains, key=lambda chain: (-chain.covered, -self._coverage(chain))
        )
        spans = [
            (self.labels[c.template], c.start, c.end, self._coverage(c))
            for c in _select_non_overlapping(ranked_chains)
        ]
        starts = [start for start, _ in phrase_hits]
        base_labels = {label for _, label in phrase_hits}
        return (
            len(phrase_hits),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base_labels)),
            ",".join(sorted(base_labels.union(label for label, *_ in spans))),
            1.0 if phrase_hits else max(map(self._coverage, chains), default=0.0),
            spans,
        )

    def _coverage(self, chain: MatchChain) -> float:
        return chain.covered / self.lengths[chain.template]

    def _needed(self, chain: MatchChain) -> float:
        return (
            1.0
            if self.lengths[chain.template] <= SHORT_TEMPLATE_WORDS
            else MIN_COVERAGE
        )


def scan(
    docs: DataFrame,
    matcher: LicenseMatcher | None = None,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Scan each text in full and add license detection columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Word positions are
    zero-based. ``n_base`` is the number of phrase occurrences, ``first_word`` and ``last_word`` are their minimum and
    maximum start positions, and ``base_labels`` lists their labels. ``spans`` holds the word ranges that match a
    template, preferring the match that covers more words when they overlap; ``labels`` also includes their labels.
    ``score`` is the highest coverage of any phrase or template. A null or empty text has no words, no labels, null
    start positions and a score of 0.

    Ties between overlapping matches go to the template that matched first in the text. Duplicate rows produce identical
    results. Very long texts are not truncated and use memory proportional to their word count.
    """
    return map_texts(
        docs, text, matcher or LicenseMatcher.from_file(), FINDINGS_SCHEMA, keep
    )


def _encode_bigrams(tokens: np.ndarray) -> np.ndarray:
    return (tokens[:-1].astype(np.int64) << 32) | tokens[1:]


def _chain_matches(matches: list[MatchChain]) -> list[MatchChain]:
    """Return the highest-coverage chain ending at each match. Matches must be sorted by end position."""
    chains = defaultdict(list)
    for match in matches:
        best = match
        for previous in reversed(chains[match.template]):
            if match.start - previous.end > MAX_GAP_WORDS:
                break
            template_advance = match.template_end - previous.template_end
            gain = min(match.covered, match.end - previous.end, template_advance)
            if gain > 0 and template_advance - match.covered <= MAX_GAP_WORDS:
                best = max(
                    best,
                    match._replace(
                        covered=previous.covered + gain, start=previous.start
                    ),
                )
        chains[match.template].append(best)
    return [chain for template_chains in chains.values() for chain in template_chains]


def _select_non_overlapping(ranked_chains: list[MatchChain]) -> list[MatchChain]:
    used_positions, selected = set(), []
    for chain in ranked_chains:
        if used_positions.isdisjoint(range(chain.start, chain.end)):
            used_positions.update(range(chain.start, chain.end))
            selected.append(chain)
    return sorted(selected, key=lambda chain: chain.start)
