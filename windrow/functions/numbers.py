"""Helpers for handling missing values and parsing numbers from strings.

Spark orders NaN above every number, so ``NaN > limit`` is true. The library therefore converts NaN
to null on read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    floor,
    lit,
    nanvl,
    regexp_extract,
    try_divide,
    when,
)

from windrow.functions.columns import ColumnOrName, column, fill_null

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return nanvl(value, lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input yields null."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), column(value))


def count_non_missing(values: ColumnOrName) -> Column:
    """Count the elements of a float array that are neither null nor NaN. A null array yields 0."""
    return fill_null(
        array_size(array_compact(array_remove(values, lit(math.nan).cast("float")))), 0
    )


def floor_div(value: ColumnOrName, divisor: float | Column) -> Column:
    """Divide and round toward negative infinity."""
    return floor(column(value) / divisor)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 if either operand is null or the denominator is zero."""
    return fill_null(try_divide(numerator, denominator), 0.0)


def clamp(value: ColumnOrName, low: float | Column, high: float | Column) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    value = column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse the entire string as a double, or return null. Rejects ``NaN``, ``Infinity`` and ``1d``."""
    text = column(text)
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def leading_number(text: ColumnOrName) -> Column:
    """Parse the numeric prefix after any leading spaces, or return null. For example, ``" 40.5N"`` yields 40.5."""
    return regexp_extract(text, rf"\A *({DECIMAL_PATTERN})", 1).try_cast("double")
