"""Jobs that serve source state, point forecast and radar region requests in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from windrow.config.feeds import SOURCES
from windrow.functions.columns import make_struct, inline_structs
from windrow.operators import catalog, point_forecasts, radar_regions, validation
from windrow.sources.stores import store, write_table
from windrow.sources.tables import (
    FILE_LISTING,
    FORECAST_BLOCKS,
    RADAR_RAYS,
    SERVICE_REQUESTS,
)
from windrow.workspace import resolve_output_root, run_concurrently


def latest_source_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report data availability, freshness and file count per mirror and source.

    Writes the result to ``state`` and the catalogue of the five sources to ``sources``.
    """
    root = resolve_output_root(spark, output_dir, "latest_source_state")
    state = catalog.summarise_sources(FILE_LISTING.read(spark, data_dir))
    sources = spark.range(1).select(
        inline_structs(make_struct(**source._asdict()) for source in SOURCES)
    )
    stored_df, _ = run_concurrently(
        lambda: store(state, f"{root}/state"),
        lambda: write_table(sources, f"{root}/sources"),
    )
    return stored_df


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate forecast request coordinates and radar request bounding boxes, and report each error."""
    validated_requests = validation.validate_requests(
        SERVICE_REQUESTS.read(spark, data_dir), "forecast", "radar"
    )
    return validated_requests.select("request_id", "kind", "outcome", "coordinates")


def point_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a 24-hour forecast from the nearest grid cell for each request; hour 0 is the current conditions.

    Writes one nested response per request to ``answers``, and invalid requests with their errors to ``rejected``.
    """
    root = resolve_output_root(spark, output_dir, "point_forecast")
    requests = validation.validate_requests(
        SERVICE_REQUESTS.read(spark, data_dir), "forecast"
    )
    blocks = FORECAST_BLOCKS.read(spark, data_dir)
    located_requests, _ = run_concurrently(
        lambda: _locate_requests(requests, blocks),
        lambda: write_table(
            validation.get_invalid_requests(requests), f"{root}/rejected"
        ),
    )
    responses = point_forecasts.format_responses(
        point_forecasts.with_hourly_forecast(located_requests, blocks)
    )
    return _explode_series(store(responses, f"{root}/answers"), "hourly")


def point_forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven days of daily high, low and precipitation probability for each forecast request."""
    requests = validation.validate_requests(
        SERVICE_REQUESTS.read(spark, data_dir), "forecast"
    )
    blocks = FORECAST_BLOCKS.read(spark, data_dir)
    return _explode_series(
        point_forecasts.with_daily_forecast(_locate_requests(requests, blocks), blocks),
        "daily",
    )


def point_forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one response document per forecast request, with location, current, hourly and daily sections."""
    requests = validation.validate_requests(
        SERVICE_REQUESTS.read(spark, data_dir), "forecast"
    )
    blocks = FORECAST_BLOCKS.read(spark, data_dir)
    located_requests = _locate_requests(requests, blocks)
    daily_forecasts = point_forecasts.with_daily_forecast(
        located_requests, blocks
    ).select("request_id", "daily")
    return point_forecasts.format_responses(
        point_forecasts.with_hourly_forecast(located_requests, blocks).join(
            daily_forecasts, "request_id"
        )
    )


def radar_region_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the range of the latest reflectivity within each radar request's bounding box.

    Writes invalid requests with their errors to ``rejected``.
    """
    root = resolve_output_root(spark, output_dir, "radar_region_summary")
    requests = validation.validate_requests(
        SERVICE_REQUESTS.read(spark, data_dir), "radar"
    )
    bounding_boxes = validation.valid(requests, *radar_regions.EDGES)
    summaries, _ = run_concurrently(
        lambda: radar_regions.summarise_regions(
            bounding_boxes, RADAR_RAYS.read(spark, data_dir)
        ),
        lambda: write_table(
            validation.get_invalid_requests(requests), f"{root}/rejected"
        ),
    )
    return summaries


def _locate_requests(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    return point_forecasts.resolve_cell_and_cycle(
        validation.valid(requests, "lat", "lon"), blocks
    )


def _explode_series(responses: DataFrame, series_col: str) -> DataFrame:
    exploded_df = responses.select("request_id", "cycle_ts", inline(series_col))
    step_col, *value_cols = exploded_df.columns[2:]
    return exploded_df.select("request_id", step_col, "cycle_ts", *value_cols)
