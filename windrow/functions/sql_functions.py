"""Scalar functions for use in Spark SQL queries.

They are SQL UDFs, so Spark inlines them into the query: they need no Python worker and preserve whole-stage codegen.
Each returns exactly the same value as the column function of the same name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from windrow.config.feeds import MODELS
from windrow.functions import geo, units


class SqlFunction(NamedTuple):
    parameters: str
    returns: str
    body: str


def _make_unit_conversion(body: str) -> SqlFunction:
    return SqlFunction("x DOUBLE", "DOUBLE", body)


def _model_attribute_sql(attr: str) -> str:
    return f"CASE model {' '.join(f'WHEN {name!r} THEN {getattr(model, attr)}' for name, model in MODELS.items())} END"


_MIDNIGHT = "CAST(CAST(ts AS DATE) AS TIMESTAMP_NTZ)"
_CYCLE_HOURS = _model_attribute_sql("cycle_hours")
_MODEL_AND_TS_PARAMS = "model STRING, ts TIMESTAMP_NTZ"

FUNCTIONS = {
    "kelvin_to_celsius": _make_unit_conversion(f"x - {units.ZERO_CELSIUS_IN_KELVIN}D"),
    "kelvin_to_fahrenheit": _make_unit_conversion(
        f"(x - {units.ZERO_CELSIUS_IN_KELVIN}D) * 9 / 5 + 32"
    ),
    "celsius_to_fahrenheit": _make_unit_conversion("x * 9 / 5 + 32"),
    "fahrenheit_to_celsius": _make_unit_conversion("(x - 32) * 5 / 9"),
    "mps_to_knots": _make_unit_conversion(f"x * {units.KNOTS_PER_MPS}D"),
    "knots_to_mps": _make_unit_conversion(f"x / {units.KNOTS_PER_MPS}D"),
    "mps_to_mph": _make_unit_conversion(f"x * {units.MPH_PER_MPS}D"),
    "hpa_to_inhg": _make_unit_conversion(f"x * {units.INHG_PER_HPA}D"),
    "inches_to_mm": _make_unit_conversion(f"x * {units.MM_PER_INCH}D"),
    "miles_to_km": _make_unit_conversion(f"x * {units.KM_PER_MILE}D"),
    "finite": _make_unit_conversion(
        "CASE WHEN abs(x) < CAST('Infinity' AS DOUBLE) THEN x END"
    ),
    "magnitude": SqlFunction(
        "east DOUBLE, north DOUBLE", "DOUBLE", "sqrt(east * east + north * north)"
    ),
    "wind_direction": SqlFunction(
        "east DOUBLE, north DOUBLE",
        "DOUBLE",
        "(degrees(atan2(-east, -north)) + 360) % 360",
    ),
    "great_circle_km": SqlFunction(
        "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE",
        "DOUBLE",
        f"{2 * geo.EARTH_RADIUS_KM}D * asin(sqrt(least(1D, pow(sin(radians(lat2 - lat1) / 2), 2)"
        " + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) * sin(radians(lon2 - lon1) / 2))))",
    ),
    "station_id": SqlFunction(
        "typed STRING",
        "STRING",
        "concat(IF(left(upper(typed), 1) IN ('K', 'P'), '', 'K'), upper(typed))",
    ),
    "long_name": SqlFunction(
        "variable STRING", "STRING", "initcap(replace(variable, '_', ' '))"
    ),
    "day_of_year_path": SqlFunction(
        "ts TIMESTAMP_NTZ", "STRING", "date_format(CAST(ts AS DATE), 'yyyy/DDD')"
    ),
    "valid_time": SqlFunction(
        "cycle_ts TIMESTAMP_NTZ, fhr INT",
        "TIMESTAMP_NTZ",
        "cycle_ts + make_dt_interval(0, fhr)",
    ),
    "current_cycle": SqlFunction(
        _MODEL_AND_TS_PARAMS,
        "TIMESTAMP_NTZ",
        f"{_MIDNIGHT} + make_dt_interval(0, "
        "CAST(CASE model WHEN 'gfs' THEN least((hour(ts) + 1) div 6 * 6, 18) WHEN 'hrrr' THEN hour(ts) END AS INT))",
    ),
    "next_publication_time": SqlFunction(
        _MODEL_AND_TS_PARAMS,
        "TIMESTAMP_NTZ",
        f"{_MIDNIGHT} + make_dt_interval(0, hour(ts) - hour(ts) % {_CYCLE_HOURS} + {_CYCLE_HOURS}, "
        f"{_model_attribute_sql('publication_delay_minutes')})",
    ),
}


def register(spark: SparkSession, *names: str, prefix: str = "") -> None:
    """Register the named ``FUNCTIONS`` (all by default) as temporary functions, skipping any that already exist.

    Use ``prefix`` to avoid name collisions with your own functions.
    """
    for name in names or FUNCTIONS:
        parameters, returns, body = FUNCTIONS[name]
        if not spark.catalog.functionExists(f"{prefix}{name}"):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}({parameters}) RETURNS {returns} RETURN {body}"
            )
