"""Cycle and publication schedules of the forecast models."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from windrow.config.feeds import MODELS, ForecastModel
from windrow.functions.columns import ColumnOrName, column, lookup
from windrow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    hours,
    time_bucket,
    bucket_to_timestamp,
    seconds,
)


def parse_cycle_time(model: ForecastModel, text: str) -> datetime:
    """Parse an ISO timestamp, raising ``ValueError`` if it is not a cycle start time for the model."""
    cycle_start = datetime.fromisoformat(str(text))
    if cycle_start.timetz() not in [
        time(hour) for hour in range(0, 24, model.cycle_hours)
    ]:
        raise ValueError(
            f"{text} is no cycle of {model.name}, which starts every {model.cycle_hours} h from 00:00."
        )
    return cycle_start


def model_attribute(model: ColumnOrName, attribute: str) -> Column:
    """Look up a ``ForecastModel`` attribute by each row's model name."""
    return lookup(
        model, {name: getattr(config, attribute) for name, config in MODELS.items()}
    )


def cycle_seconds(model: ColumnOrName) -> Column:
    """Return the model's cycle interval in seconds."""
    return model_attribute(model, "cycle_hours") * HOUR


def valid_time(
    cycle_ts: ColumnOrName = "cycle_ts", fhr: ColumnOrName = "fhr"
) -> Column:
    """Return the forecast valid time: the cycle time plus the forecast hour."""
    return column(cycle_ts) + hours(column(fhr))


def publication_time(model: ColumnOrName, cycle_ts: ColumnOrName) -> Column:
    """Return the time at which a cycle's files are expected on the mirrors."""
    return column(cycle_ts) + seconds(
        model_attribute(model, "publication_delay_minutes") * MINUTE
    )


def next_publication_time(model: ColumnOrName, ts: ColumnOrName) -> Column:
    """Return the expected publication time of the first cycle that starts strictly after ``ts``."""
    interval_seconds = cycle_seconds(model)
    return publication_time(
        model,
        bucket_to_timestamp(time_bucket(ts, interval_seconds) + 1, interval_seconds),
    )


def current_cycle(model: ColumnOrName, ts: ColumnOrName) -> Column:
    """Return the cycle to use for a request made at ``ts``.

    For GFS, the selection advances one hour before each cycle starts but never rolls over to the next date.
    """
    hour = F.hour(ts)
    gfs_cycle_hour = (
        when(hour < 5, 0).when(hour < 11, 6).when(hour < 17, 12).otherwise(18)
    )
    return lookup(
        model,
        {
            "gfs": floor_time(ts, DAY) + hours(gfs_cycle_hour),
            "hrrr": floor_time(ts, HOUR),
        },
    )
