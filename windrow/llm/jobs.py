"""Jobs that run the operators on the ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from windrow.llm import (
    bpe,
    exact_dedup,
    hard_negatives,
    language,
    lexical_search,
    licenses,
    main_text,
    near_dedup,
    packing,
    sharding,
    suffix_dedup,
    toxicity,
)
from windrow.llm.columns import text_or_empty
from windrow.llm.tables import read_table
from windrow.workspace import materialize, resolve_output_root

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
ANCHOR_EVERY = 100


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to the given fold. Null ids belong to no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def train_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents, holding out the labels in one of five folds."""
    return toxicity.train(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~in_fold(0, 5))
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document chunks into 4096-token sequences, returning each chunk's position and a token id checksum."""
    limits = packing.SequenceLimits()
    tokenizer_file = _tokenizer_file(tokenizer_dir, WORD_VOCABULARY)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_file, END_OF_DOCUMENT, limits.tokens, keep=["doc_id"]
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_sequences(checksummed, limits)


def mine_triplets(embeddings: DataFrame, anchor_every: int = ANCHOR_EVERY) -> DataFrame:
    """Mine hard negatives from all rows, using rows whose id is a multiple of ``anchor_every`` as anchors."""
    return hard_negatives.mine_hard_negatives(
        embeddings, col("vec_id") % anchor_every == 0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels of ``held_out`` rows are excluded from training to allow evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(docs, train_toxicity(docs, data_dir), keep=["doc_id"])
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, _tokenizer_file(tokenizer_dir, BYTE_VOCABULARY), keep=["doc_id"]
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes, and their positions."""
    return licenses.scan(read_table(spark, data_dir, "documents"), keep=["doc_id"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    tree = main_text.train(main_text.load_labelled_blocks(spark))
    texts = main_text.extract_main_text(
        read_table(spark, data_dir, "pages"), tree, keep=["page_id", "url"]
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate spans of 400 bytes or more, and compute a digest of the retained text."""
    marked = suffix_dedup.mark_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    retained_spans = suffix_dedup.get_retained_spans(
        text_or_empty("text"), col("repeats")
    )
    return marked.select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(array_join(retained_spans.cast("array<string>"), ""), 256).alias(
            "kept_sha256"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. Rows marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = language.detect_language(
        docs, language.train(docs.where(~in_fold(2, 4))), keep=["doc_id"]
    )
    return predicted.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% similarity of three-word shingles, keeping the lowest id in each cluster."""
    similarity_config = near_dedup.SimilarityConfig(shingle_words=3, percent=85)
    return near_dedup.mark_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity_config
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the highest id in each group."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def training_triplets(
    spark: SparkSession, data_dir: str, *, anchor_every: int = ANCHOR_EVERY
) -> DataFrame:
    """Pair each anchor with its top five positives, and each pair with five hard negatives."""
    return mine_triplets(read_table(spark, data_dir, "embeddings"), anchor_every)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_shards: int = 8,
) -> DataFrame:
    """Assign each document a shard and a ``slot``, balancing shards by bytes and co-locating identical texts.

    Each run adds a ``slot_map`` version that moves as few documents as possible. ``grown_shard`` is null because a
    document's placement after adding a shard depends on the sizes of the other documents.
    """
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size_bytes().alias("size"),
        crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        xxhash64(text_or_empty("text")).alias("text_hash"),
    )
    records = materialize(doc_stats)
    path = f"{resolve_output_root(spark, output_dir, 'document_shards')}/slot_map"
    slot_map = sharding.rebalance(
        records, n_shards, path, size="size", group="text_hash"
    )
    return sharding.assign_positions(records, slot_map).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return lexical_search.search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
