"""Long-format, hourly and daily series from the station archive. Corrections supersede the original reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.config.feeds import VARIABLE_NAMES
from windrow.functions import sql_functions
from windrow.operators import reports
from windrow.sources.tables import STATION_OBS

DISPLAY_VALUES_SQL = """
SELECT DISTINCT report_id, windrow_station_id(station) AS station, valid_ts,
    windrow_fahrenheit_to_celsius(windrow_finite(temperature)) AS temperature_c,
    windrow_mps_to_mph(windrow_knots_to_mps(windrow_finite(wind_speed))) AS wind_mph,
    windrow_inches_to_mm(windrow_finite(precipitation)) AS precipitation_mm,
    windrow_hpa_to_inhg(windrow_finite(pressure)) AS pressure_inhg,
    windrow_miles_to_km(windrow_finite(visibility)) AS visibility_km,
    windrow_next_publication_time('hrrr', valid_ts) AS next_forecast_at
FROM {station_obs}
"""


def station_obs_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot reports to one row per reported value, with its variable name, unit and metric equivalent."""
    return reports.to_long(_read_latest_reports(spark, data_dir))


def station_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station to a regular hourly series, including hours with no reports."""
    return reports.build_hourly_series(_read_latest_reports(spark, data_dir))


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily high, low, fraction of reports with precipitation and seven-day extremes."""
    return reports.build_daily_summary(_read_latest_reports(spark, data_dir))


def reporting_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reporting stations per hour and over the trailing 24 hours, as a measure of coverage."""
    return reports.estimate_station_counts(STATION_OBS.read(spark, data_dir))


def _read_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.get_latest_reports(STATION_OBS.read(spark, data_dir), VARIABLE_NAMES)


def station_display_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reports to display units and add the next hourly forecast time, using the library's SQL functions."""
    sql_functions.register(spark, prefix="windrow_")
    return spark.sql(DISPLAY_VALUES_SQL, station_obs=STATION_OBS.read(spark, data_dir))
