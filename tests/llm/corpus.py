"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

# Names that collide with the operators' output and intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "Score predicted row _row id key block _block bits salt count size digest start length ids offset spans repeats "
    "_text kept hash whole fingerprint token_ids a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\x00",
    "1 2 3",
    "İ ǅ ß Σ     é",
    "😀" * 3,
    "x" * 30_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with each text's index as ``doc_id`` and extra columns with conflicting names."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark: SparkSession, ids_and_texts: Iterable[tuple]) -> DataFrame:
    base_df = create_df(spark, "doc_id bigint, text string", ids_and_texts).coalesce(2)
    return base_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("own")))


def generate_text(
    random: Random, n_words: int, syllables: str = "ka lo mi ne ru sa te vo zu é"
) -> str:
    return " ".join(
        "".join(random.choices(syllables.split(), k=random.randint(2, 4)))
        for _ in range(n_words)
    )
