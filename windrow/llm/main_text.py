"""Extract the main text of web pages by removing boilerplate.

Each page is flattened into blocks. A decision tree classifies each block by its word count and link density, those of
its neighbours, and the surrounding markup (Kohlschütter et al., "Boilerplate Detection using Shallow Text
Features", 2010). Pages are processed independently, so no shuffle is required.
"""

from __future__ import annotations

import tomllib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from windrow.llm.batches import map_texts
from windrow.llm.html_blocks import FEATURES, Block, describe, parse_blocks

LABELLED_PAGES_FILE = Path(__file__).parent / "resources" / "labelled_pages.toml"
MAIN_TEXT_MARKER = "¶"
MAX_BLOCKS = 100_000
MAX_DEPTH = 16
NUM_EXCERPTS = 2
# Cost-complexity pruning: keep a split only if it avoids more than this many errors per added leaf.
LEAF_PENALTY = 3.0


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are booleans indicating whether a block is main text."""

    feature: int
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def load_labelled_blocks(
    spark: SparkSession, pages_file: str | Path = LABELLED_PAGES_FILE
) -> DataFrame:
    """Load ``FEATURES`` and the ``is_main`` label per block, from pages where a pilcrow prefixes each main-text block.

    Markup is often missing or misleading, so each page is augmented with variants that have markup hints removed, are
    marked entirely as content, or are wrapped in a form. Even with clear markup, block length can mislead, as footers
    can be long and paragraphs short, so each page also yields random excerpts with lengths shuffled between blocks.
    """
    pages = tomllib.loads(Path(pages_file).read_text(encoding="utf-8"))["pages"]
    rows = [row for html in pages for row in _generate_training_rows(html)]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), names=[*FEATURES, "is_main"])
    )


def train(
    blocks: DataFrame, max_blocks: int = MAX_BLOCKS, max_depth: int = MAX_DEPTH
) -> SplitNode | bool:
    """Train a decision tree on at most ``max_blocks`` labelled blocks, sampled by hash. Rows with nulls are ignored.

    With no labelled blocks, the tree classifies every block as main text.
    """
    non_null_df = blocks.select(*FEATURES, "is_main").dropna()
    sample = (
        non_null_df.orderBy(xxhash64(*non_null_df.columns)).limit(max_blocks).toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES]).astype(
        float
    )
    return _build_tree(features, sample["is_main"].to_numpy().astype(bool), max_depth)[
        0
    ]


def extract_main_text(
    pages: DataFrame,
    tree: SplitNode | bool,
    html: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``text`` column with each page's main-text blocks in order, joined by newlines.

    A null or empty page, or one without main text, yields an empty string. Malformed markup is parsed on a best-effort
    basis. Duplicate rows produce identical text. Very long pages are parsed in full, in linear time, using a few times
    their size in memory.
    """

    def extract_page_text(page: str) -> str:
        blocks = parse_blocks(page)
        return "\n".join(
            block.text
            for block in compress(
                blocks, (predict_is_main(tree, row) for row in describe(blocks))
            )
        )

    return map_texts(
        pages,
        html,
        lambda batch: [list(map(extract_page_text, batch.to_pylist()))],
        "text string",
        keep,
    )


def predict_is_main(tree: SplitNode | bool, features: Sequence[float]) -> bool:
    """Predict whether a block is main text from its ``FEATURES`` values."""
    while not isinstance(tree, bool):
        tree = tree.at_most if features[tree.feature] <= tree.threshold else tree.above
    return tree


def _generate_training_rows(html: str) -> Iterator[tuple]:
    """Yield the ``load_labelled_blocks`` rows for one page, including its augmented variants."""
    blocks = parse_blocks(html)
    form_blocks = parse_blocks(f"<form>{html}")
    rng = Random(html)
    labels = [block.text.startswith(MAIN_TEXT_MARKER) for block in blocks]
    texts = [block.text for block in blocks]

    def override_markup(variant: list[Block], **overrides: int) -> list[Block]:
        return [
            block._replace(place=block.place._replace(**overrides)) for block in variant
        ]

    def sample_rows(variant: list[Block], fraction: float = 1.0) -> Iterator[tuple]:
        is_sampled = [rng.random() < fraction for _ in variant]
        examples = zip(
            describe(list(compress(variant, is_sampled))),
            compress(labels, is_sampled),
            strict=True,
        )
        return ((*map(float, features), is_main) for features, is_main in examples)

    without_hints = override_markup(blocks, furniture=0, is_doubtful=False, article=0)
    for variant in (
        blocks,
        override_markup(blocks, article=0),
        without_hints,
        override_markup(without_hints, article=1),
        form_blocks,
    ):
        yield from sample_rows(variant)
    for _ in range(NUM_EXCERPTS):
        shuffled = [
            block._replace(text=text)
            for block, text in zip(blocks, rng.sample(texts, len(texts)))
        ]
        for variant in (shuffled, override_markup(shuffled, article=0), without_hints):
            yield from sample_rows(variant, rng.random())


def _build_tree(
    features: np.ndarray, is_main: np.ndarray, depth: int
) -> tuple[SplitNode | bool, float]:
    """Return the pruned tree and its cost (errors plus leaf penalties). A leaf with tied classes predicts main text.

    Splits minimize Gini impurity, with ties broken by lowest feature index and then lowest threshold.
    """
    n_main = int(is_main.sum())
    leaf = 2 * n_main >= len(is_main), min(n_main, len(is_main) - n_main) + LEAF_PENALTY
    candidate_splits = []
    for feature, column in enumerate(
        features.T if depth and 0 < n_main < len(is_main) else []
    ):
        levels, level_idx = np.unique(column, return_inverse=True)
        n_left, n_main_left = (
            np.cumsum(np.bincount(level_idx, weights))[:-1]
            for weights in (None, is_main)
        )
        impurity = sum(
            n_pos * (n - n_pos) / n
            for n, n_pos in [
                (n_left, n_main_left),
                (len(is_main) - n_left, n_main - n_main_left),
            ]
        )
        candidate_splits += [
            (cost, feature, midpoint)
            for cost, midpoint in zip(
                impurity, (levels[:-1] + levels[1:]) / 2, strict=True
            )
        ]
    if not candidate_splits:
        return leaf
    _, feature, threshold = min(candidate_splits)
    is_left = features[:, feature] <= threshold
    children, costs = zip(
        *(
            _build_tree(features[mask], is_main[mask], depth - 1)
            for mask in (is_left, ~is_left)
        ),
        strict=True,
    )
    return (
        (SplitNode(feature, float(threshold), *children), sum(costs))
        if sum(costs) < leaf[1]
        else leaf
    )
