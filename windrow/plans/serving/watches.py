"""Jobs that forecast exceedances of user-defined thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import watches
from windrow.sources.tables import ENSEMBLE_FORECASTS, SERVICE_REQUESTS


def watch_exceedance_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble probability of exceeding a user's threshold at each watched station."""
    station_watches = watches.explode_stations(
        watches.validate_watches(SERVICE_REQUESTS.read(spark, data_dir))
    )
    return watches.compute_exceedance_probabilities(
        ENSEMBLE_FORECASTS.read(spark, data_dir), station_watches
    )
