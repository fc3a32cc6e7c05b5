"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from itertools import combinations

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def repeats(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by ``length``-byte windows that are duplicated in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    result = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        result.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return result


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def connected_components(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[int]:
    """Label each text with the lowest index in its connected component of the Jaccard similarity graph."""
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and labels[i] != labels[j]
            and 100 * overlap >= threshold_pct * len(shingle_sets[i] | shingle_sets[j])
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def match_license_names(text: str | None) -> tuple:
    """Match license phrases and return (word count, match count, first match start, last match start, labels)."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    matches = [
        (i, label)
        for phrase, label in LICENSE_PHRASES.items()
        for i in range(len(words))
        if phrase.startswith(words[i])
        and words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def mine_triplets(rows, is_anchor, config):
    """Mine hard-negative triplets from (id, vector, label) rows by scoring every anchor-candidate pair."""
    valid_rows = {
        (vec_id, str(label), tuple(vector))
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    }
    quantized = [
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in sorted(valid_rows)
    ]
    anchors = {
        vec_id: (label, vector)
        for vec_id, label, vector in reversed(quantized)
        if is_anchor(vec_id)
    }
    triplets = []
    for anchor_id, (anchor_label, anchor) in anchors.items():
        positives, negatives = set(), set()
        for vec_id, label, vector in quantized:
            if vec_id != anchor_id:
                (positives if label == anchor_label else negatives).add(
                    (sum(x * y for x, y in zip(anchor, vector)), -vec_id)
                )
        for pos_score, positive in sorted(positives, reverse=True)[
            : config.n_positives
        ]:
            hard_negatives = [
                neg
                for neg in negatives
                if config.least_percent * pos_score
                <= 100 * neg[0]
                <= config.most_percent * pos_score
            ]
            ranked = enumerate(
                sorted(hard_negatives, reverse=True)[: config.n_negatives], 1
            )
            triplets += [
                (anchor_id, -positive, rank, -negative, pos_score, neg_score)
                for rank, (neg_score, negative) in ranked
            ]
    return sorted(triplets)
