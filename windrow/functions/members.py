"""Statistics over an array column of ensemble forecast members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from windrow.functions.columns import ColumnOrName, column


def valid_members(members: ColumnOrName) -> Column:
    """Cast members to double and drop nulls and NaNs. The functions below expect arrays cleaned this way."""
    return array_compact(
        array_remove(column(members).cast("array<double>"), float("nan"))
    )


def member_mean(members: ColumnOrName) -> Column:
    """Compute the ensemble mean, or null if there are no members."""
    return try_divide(
        aggregate(members, lit(0.0), lambda acc, x: acc + x), size(members)
    )


def member_spread(members: ColumnOrName, mean: ColumnOrName) -> Column:
    """Compute the sample standard deviation about ``mean``, or null if there are fewer than two members."""
    mean = column(mean)
    sum_of_squares = aggregate(
        members, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return when(size(members) > 1, sqrt(sum_of_squares / (size(members) - 1)))


def count_members_above(members: ColumnOrName, threshold: Column | float) -> Column:
    """Count the members that exceed the threshold."""
    return size(F.filter(members, lambda x: x > threshold))


def ranked_probability_score(members: ColumnOrName, observed: ColumnOrName) -> Column:
    """Compute the continuous ranked probability score (CRPS) of the members against the observed value.

    Sorting yields the mean pairwise distance without enumerating pairs: among n members, the one at
    zero-based rank i is above i others and below n - 1 - i.
    """
    count, observed = size(members), column(observed)
    terms = transform(
        sort_array(members),
        lambda x, rank: F.abs(x - observed) - x * (2 * rank - count + 1) / count,
    )
    return try_divide(aggregate(terms, lit(0.0), lambda acc, x: acc + x), count)
