"""Bloom-filtered joins between a full corpus and a table that covers a subset of its rows."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit

from windrow.llm import bloom
from windrow.llm.columns import row_key, text_or_empty
from windrow.workspace import materialize_and_count

HOT_KEYS = 10_000


def bloom_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys, shuffling only the rows that pass a Bloom filter of those keys.

    For skewed keys, set ``size`` to the lookup column holding each key's row count. The ``HOT_KEYS`` most frequent keys
    then use a broadcast join, so no shuffled key accounts for more than ``1 / HOT_KEYS`` of the rows.
    """
    lookup_df, n_keys = materialize_and_count(lookup_df, lit(True))
    candidates, unmatched = bloom.build_from_keys(lookup_df, key, n_keys).split(df, key)
    if size is None:
        joined = candidates.join(lookup_df, key, how)
    else:
        hot_keys = broadcast(lookup_df.orderBy(desc(size), key).limit(HOT_KEYS))
        joined = (
            candidates.join(hot_keys, key, "left_anti")
            .join(lookup_df, key, how)
            .unionByName(candidates.join(hot_keys, key))
        )
    return (
        joined
        if how == "inner"
        else unmatched.unionByName(joined, allowMissingColumns=True)
    )


def join_texts(df: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Join each document's ``text`` onto a table with unique ``row`` keys. Few unmatched texts are shuffled."""
    df, n_keys = materialize_and_count(df, lit(True))
    texts = docs.select(
        row_key(doc_id, text).alias("row"), text_or_empty(text).alias("text")
    )
    candidates, _ = bloom.build_from_keys(df, "row", n_keys).split(texts, "row")
    return df.join(candidates.dropDuplicates(["row"]), "row")
