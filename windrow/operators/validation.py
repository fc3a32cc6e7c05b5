"""Validate the user-supplied coordinates and bounding boxes in requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, get, size, split, transform, when

from windrow.functions.columns import evaluate_once, lookup, fill_null
from windrow.functions.numbers import leading_number

OK = "ok"


def validate_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Filter requests to the given kinds (forecast, radar) and add the validation ``outcome`` and parsed ``coordinates``.

    The coordinates are [lat, lon] for a forecast request, [west, south, east, north] for a radar request, and null if
    validation fails.
    """
    raw_coordinates = lookup(
        "kind", {"forecast": array("lat", "lon"), "radar": split("bbox", ",")}
    )
    parsed_coordinates = col("_numbers")
    has_parse_error = exists(parsed_coordinates, lambda number: number.isNull())
    point_error = (
        when(_is_blank("lat") | _is_blank("lon"), "missing_coordinates")
        .when(has_parse_error, "invalid_coordinates")
        .when(
            (F.abs(get(parsed_coordinates, 0)) > 90)
            | (F.abs(get(parsed_coordinates, 1)) > 180),
            "out_of_range",
        )
    )
    bbox_error = when(_is_blank("bbox"), "missing_bbox").when(
        has_parse_error | (size(parsed_coordinates) != 4), "invalid_bbox"
    )
    outcome = fill_null(
        lookup("kind", {"forecast": point_error, "radar": bbox_error}), OK
    )
    return (
        requests.where(col("kind").isin(*kinds))
        .withColumn(
            "_numbers", evaluate_once(transform(raw_coordinates, leading_number))
        )
        .withColumn("outcome", evaluate_once(outcome))
        .select(
            *requests.columns,
            "outcome",
            when(col("outcome") == OK, parsed_coordinates).alias("coordinates"),
        )
    )


def valid(validated: DataFrame, *coordinate_names: str) -> DataFrame:
    """Return the requests that passed validation, with their coordinates unpacked into the named columns."""
    coordinates = (
        get("coordinates", index).alias(name)
        for index, name in enumerate(coordinate_names)
    )
    return validated.where(col("outcome") == OK).select(
        "request_id", "ts", "place", *coordinates
    )


def get_invalid_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw input and ``error``."""
    failed = validated.where(col("outcome") != OK)
    return failed.select(
        "request_id",
        "ts",
        "kind",
        "place",
        "lat",
        "lon",
        "bbox",
        col("outcome").alias("error"),
    )


def _is_blank(name: str) -> Column:
    return fill_null(name, "") == ""
