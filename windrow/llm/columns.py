"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)


def text_or_empty(col_name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Fast path: on pure ASCII, ``lower`` gives the same result as ``translate`` and is many times faster.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that sorts by ID and identifies a document even if its ID is null or not unique."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text_hash")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
