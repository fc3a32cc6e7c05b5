"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns; the last
returns the position of each document chunk. Null and empty texts are treated as non-toxic and as duplicates of each
other, so one of them reaches the packing stage, as a single end-of-document token. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from windrow.llm import exact_dedup, jobs, near_dedup, suffix_dedup, toxicity
from windrow.workspace import materialize

# Minimum duplicate span length. Fifty words of typical prose take at least this many bytes.
PASSAGE_BYTES = 240


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in the data folder.

    Null and empty texts are kept, and duplicate rows get the same prediction. Without labels, nothing is dropped.
    """
    return toxicity.drop_toxic(docs, jobs.train_toxicity(docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id.

    Null and empty texts are duplicates of each other. Fully identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% similarity of five-word shingles and keep the lowest id in each cluster.

    Texts with no words never match and are always kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long duplicate spans, recompute the character count, and drop documents that become empty.

    The input must have an ``n_chars`` column, which is updated. Null and empty input texts pass through unchanged.
    """
    updated_n_chars = coalesce(length("text").cast("long"), "n_chars")
    return suffix_dedup.remove_duplicate_spans(docs, PASSAGE_BYTES).withColumn(
        "n_chars", updated_n_chars
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 4096-token sequences.

    Long texts are split into multiple chunks, null or empty texts yield a single end-of-document token, and duplicate
    rows are packed separately.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
