"""Two-pass exact deduplication using only built-in Spark functions.

The first pass builds a Bloom filter of the text hashes that occur more than once. In the second, rows that do not match
the filter are known to be unique and skip the shuffle. Only the remaining candidates are shuffled and compared by
SHA-256, so a false positive adds a little work but never drops a row.

Texts are compared after lowercasing ASCII letters, and null is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from windrow.llm import bloom
from windrow.llm.columns import lower_ascii, text_or_empty
from windrow.workspace import materialize_and_count

NUM_SALTS = 1024


def text_digest(text_col: str) -> Column:
    """Return the SHA-256 digest of the normalized text as lowercase hex."""
    return sha2(lower_ascii(text_or_empty(text_col)), 256)


def mark_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_blocks: int = bloom.MAX_BLOCKS,
) -> DataFrame:
    """Return each input row's ID, ``keep_id`` (the retained row's ID), ``group_size``, ``kept`` and ``text_sha256``.

    The largest ID in each duplicate group is retained, with null IDs ranked last. Repeated rows each count towards
    ``group_size``, and all rows that share the retained ID are marked as kept. Other columns are ignored.
    ``max_blocks`` limits the size of the broadcast Bloom filter.
    """
    salt = pmod(xxhash64(spark_partition_id()), lit(NUM_SALTS))
    digests_df = df.select(
        col(id_col).alias("id"),
        text_digest(text_col).alias("text_sha256"),
        salt.alias("salt"),
    )
    digests_df, n_rows = materialize_and_count(digests_df, lit(True))
    candidates_df, unique_df = bloom.build_from_duplicate_keys(
        digests_df, "text_sha256", n_rows, max_blocks
    ).split(digests_df, "text_sha256")

    # Salt the aggregation and join keys so that a large duplicate group does not skew a single task.
    partial_df = candidates_df.groupBy("text_sha256", "salt").agg(
        F.max("id").alias("keep_id"), count("*").alias("group_size")
    )
    window = Window.partitionBy("text_sha256")
    totals_df = partial_df.withColumns(
        {
            "keep_id": F.max("keep_id").over(window),
            "group_size": F.sum("group_size").over(window),
        }
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long")}
    )
    return singletons_df.unionByName(
        candidates_df.join(totals_df, ["text_sha256", "salt"])
    ).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_blocks: int = bloom.MAX_BLOCKS,
) -> DataFrame:
    """Deduplicate by text, returning each group's row with the largest ID unchanged. Ties are broken arbitrarily."""
    keyed_df = df.select(
        text_digest(text_col).alias("digest"),
        struct(id_col).alias("rank"),
        struct("*").alias("whole"),
    )
    candidates_df, unique_df = bloom.build_from_duplicate_keys(
        keyed_df, "digest", df.count(), max_blocks
    ).split(keyed_df, "digest")
    deduped_df = candidates_df.groupBy("digest").agg(
        max_by("whole", "rank").alias("whole")
    )
    return unique_df.select("whole.*").union(deduped_df.select("whole.*"))
