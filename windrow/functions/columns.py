"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def aliased_columns(**values: Any) -> list[Column]:
    """Return each expression or literal as a column aliased to its keyword."""
    return [lit(value).alias(name) for name, value in values.items()]


def make_struct(**fields: Any) -> Column:
    """Build a struct from named expressions or literals."""
    return struct(*aliased_columns(**fields))


def inline_structs(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each, with their fields as columns."""
    return inline(array(*structs))


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so that it is evaluated only once per row.

    Predicate pushdown inlines a plain expression into every filter that references it. A generator acts
    as an optimization barrier, which avoids repeating expensive work such as parsing.
    """
    return explode(array(value))


def lookup(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map ``key`` to an expression or literal using CASE WHEN, falling back to ``default``."""
    key = column(key)
    case_expr = None
    for candidate, value in mapping.items():
        case_expr = (
            when(key == candidate, value)
            if case_expr is None
            else case_expr.when(key == candidate, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def fill_null(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))
