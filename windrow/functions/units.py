"""Unit conversions. Do not reorder the operations: thresholds are compared with the exact floating-point result."""

from __future__ import annotations

from pyspark.sql import Column

from windrow.config.feeds import STATION_VARIABLES
from windrow.functions.columns import ColumnOrName, column

# Conversion constants, at the precision used for display.
ZERO_CELSIUS_IN_KELVIN = 273.15
KNOTS_PER_MPS = 1.94384
MPH_PER_MPS = 2.23694
INHG_PER_HPA = 0.02953
MM_PER_INCH = 25.4
KM_PER_MILE = 1.609344


def kelvin_to_celsius(kelvin: ColumnOrName) -> Column:
    return column(kelvin) - ZERO_CELSIUS_IN_KELVIN


def celsius_to_fahrenheit(celsius: ColumnOrName) -> Column:
    return column(celsius) * 9 / 5 + 32


def kelvin_to_fahrenheit(kelvin: ColumnOrName) -> Column:
    return celsius_to_fahrenheit(kelvin_to_celsius(kelvin))


def fahrenheit_to_celsius(fahrenheit: ColumnOrName) -> Column:
    return (column(fahrenheit) - 32) * 5 / 9


def mps_to_knots(mps: ColumnOrName) -> Column:
    return column(mps) * KNOTS_PER_MPS


def knots_to_mps(knots: ColumnOrName) -> Column:
    return column(knots) / KNOTS_PER_MPS


def mps_to_mph(mps: ColumnOrName) -> Column:
    return column(mps) * MPH_PER_MPS


def hpa_to_inhg(hpa: ColumnOrName) -> Column:
    return column(hpa) * INHG_PER_HPA


def inches_to_mm(inches: ColumnOrName) -> Column:
    return column(inches) * MM_PER_INCH


def miles_to_km(miles: ColumnOrName) -> Column:
    return column(miles) * KM_PER_MILE


_TO_METRIC = {
    "F": fahrenheit_to_celsius,
    "kt": knots_to_mps,
    "in": inches_to_mm,
    "mi": miles_to_km,
}
_STATION_UNITS = {variable.name: variable.unit for variable in STATION_VARIABLES}


def to_metric_units(variable: str) -> Column:
    """Convert the named station variable from its reported unit to metric."""
    return _TO_METRIC.get(_STATION_UNITS[variable], column)(variable)
