"""Jobs that serve point requests with observations from the nearest ground stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from windrow.functions.numbers import finite, is_finite
from windrow.operators import asof, neighbours, validation
from windrow.sources.stores import write_table
from windrow.sources.tables import SERVICE_REQUESTS, STATION_OBS
from windrow.workspace import resolve_output_root, run_concurrently

CONDITION_VARIABLES = ("temperature", "wind_speed", "wind_direction")


def nearest_station_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_stations: int = 5,
) -> DataFrame:
    """Return the nearest stations (five by default) and their latest observations for each point request.

    A station's location comes from its latest report with finite coordinates. Its conditions, in station units, come
    from an as-of join to its latest report at or before the request time. There is no limit on distance or report
    age. Writes invalid requests with their errors to ``rejected``.
    """
    root = resolve_output_root(spark, output_dir, "nearest_station_conditions")
    requests = validation.validate_requests(
        SERVICE_REQUESTS.read(spark, data_dir), "forecast"
    )
    reports = STATION_OBS.read(spark, data_dir)
    latest_location = F.max(struct("valid_ts", "report_id", "lat", "lon")).alias(
        "latest"
    )
    stations = (
        reports.where(is_finite("lat") & is_finite("lon"))
        .groupBy("station")
        .agg(latest_location)
        .select("*", "latest.*")
    )
    nearest_pairs, _ = run_concurrently(
        lambda: neighbours.join_k_nearest(
            validation.valid(requests, "lat", "lon"), stations, "station", n_stations
        ),
        lambda: write_table(
            validation.get_invalid_requests(requests), f"{root}/rejected"
        ),
    )
    request_stations = nearest_pairs.select(
        "request_id", col("rank").alias("station_rank"), "station", "distance_km", "ts"
    )
    observations = reports.select(
        "station",
        "valid_ts",
        "report_id",
        *(finite(name).alias(name) for name in CONDITION_VARIABLES),
    )
    return asof.join_asof(
        request_stations, observations, ["station"], "ts", "valid_ts", "report_id"
    ).drop("ts", "report_id")
