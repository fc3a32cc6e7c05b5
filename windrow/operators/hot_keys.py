"""Salted joins for skewed data, where a single hot key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

from windrow.functions.columns import fill_null

ROWS_PER_SALT = 500_000
MAX_SALTED_KEYS = 10_000


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    rows_per_salt: int = ROWS_PER_SALT,
    salted_keys: int = MAX_SALTED_KEYS,
) -> DataFrame:
    """Inner join ``df`` with ``lookup_df``, which has few rows per key, salting hot keys to spread them across tasks.

    A key gets one salt per ``rows_per_salt`` rows, and only its lookup rows are replicated. Only the ``salted_keys``
    most frequent keys are salted, which bounds the broadcast size; any other key exceeding ``rows_per_salt`` holds
    less than ``1 / salted_keys`` of the rows and is joined unsalted. Neither setting affects the result.

    The salt is a hash of the row's values, so it is deterministic across task retries and identical rows share a
    partition. The key columns of ``df`` are scanned twice.
    """
    keys = list(keys)
    required_salts = ceil(count("*") / rows_per_salt).cast("int").alias("_n_salts")
    salt_counts = df.groupBy(*keys).agg(required_salts).where("_n_salts > 1")
    hot_keys_table = salt_counts.orderBy(desc("_n_salts")).limit(salted_keys).toArrow()
    if not hot_keys_table.num_rows:
        return df.join(lookup_df, keys)

    hot_keys = broadcast(
        df.sparkSession.createDataFrame(hot_keys_table, salt_counts.schema)
    )
    n_salts = fill_null("_n_salts", 1)
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(F.hash(*hashable_cols), n_salts)
    )
    replicated = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_n_salts")
        .join(replicated.drop("_n_salts"), [*keys, "_salt"])
        .drop("_salt")
    )
