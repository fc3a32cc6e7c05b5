"""Builders for small test input tables. Row builders supply defaults for the fields a test does not set."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.config.feeds import MODELS
from windrow.sources import tables
from windrow.sources.tables import Table

NAN = float("nan")
INF = float("inf")
START = datetime(2024, 3, 9)
CSV_HEADER = "station,valid,tmpf,dwpf,sknt,drct,p01i,mslp,vsby"
ALL_TABLES = [member for member in vars(tables).values() if isinstance(member, Table)]

Row = dict[str, Any]


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def to_arrow(schema: str, rows: Iterable[Row | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Row | tuple]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows), schema)


class DataFolder:
    """A test data folder initialized with an empty Parquet file for every table."""

    def __init__(self, spark: SparkSession, path: Path):
        self.spark = spark
        self.path = str(path)
        path.mkdir(parents=True, exist_ok=True)
        for table in ALL_TABLES:
            pq.write_table(to_arrow(table.schema, []), table.path(self.path))

    def put(self, table: Table, rows: Iterable[Row]) -> DataFrame:
        """Overwrite a table with the given rows and return it as a DataFrame."""
        pq.write_table(to_arrow(table.schema, rows), table.path(self.path))
        return table.read(self.spark, self.path)


def report(
    report_id: int, valid_ts: datetime, station: str = "KAAA", **values: Any
) -> Row:
    return {
        "report_id": report_id,
        "station": station,
        "valid_ts": valid_ts,
        "received_at": valid_ts,
        **values,
    }


def station_file(
    file_id: int, *lines: str, name: str = "KAAA_20240309_20240310.csv", **values: Any
) -> Row:
    return {
        "file_id": file_id,
        "file_name": name,
        "fetched_at": at(48),
        "content": "\n".join(lines),
        **values,
    }


def block(variable: str, fill: Any, model: str = "gfs", **values: Any) -> Row:
    """Build a forecast block row. ``fill`` is a constant or a function of the row and column index."""
    size = MODELS[model].cells_per_degree
    cells = [
        [fill(i, j) if callable(fill) else fill for j in range(size)]
        for i in range(size)
    ]
    position = {"level_hpa": 0, "lat_idx0": 50 * size, "lon_idx0": 260 * size}
    return {
        "model": model,
        "cycle_ts": at(),
        "fhr": 0,
        "variable": variable,
        "cells": cells,
        **position,
        **values,
    }


def ensemble(variable: str, members: Sequence[float | None], **values: Any) -> Row:
    return {
        "station": "KAAA",
        "cycle_ts": at(),
        "fhr": 6,
        "variable": variable,
        "members": members,
        **values,
    }


def goes_path(
    band: int | None = 13,
    start: datetime = START,
    product: str = "ABI-L1b-RadC",
    made: int = 4,
) -> str:
    timestamps = (
        f"{start + timedelta(minutes=minutes):%Y%j%H%M%S}0" for minutes in (0, 3, made)
    )
    file_name = "OR_{}-M6{}_G16_s{}_e{}_c{}.nc".format(
        product, "" if band is None else f"C{band:02d}", *timestamps
    )
    return f"goes/{product}/{start:%Y/%j/%H}/{file_name}"


def tile(path: str, y0: int = 0, x0: int = 0, **variables: Any) -> Row:
    """Build a satellite tile row with the variables in argument order, each filled by a constant or a function."""
    layers = [
        {
            "name": name,
            "pixels": [
                [fill(i, j) if callable(fill) else fill for j in range(8)]
                for i in range(8)
            ],
        }
        for name, fill in variables.items()
    ]
    return {"path": path, "y0": y0, "x0": x0, "variables": layers}


def ray(
    ray_no: int,
    azimuth_deg: float,
    reflectivity: Sequence[float | None] | None,
    **values: Any,
) -> Row:
    volume = {"station": "KTLX", "scan_ts": at(), "site_lat": 40.0, "site_lon": -100.0}
    geometry = {
        "elevation_deg": 0.5,
        "azimuth_deg": azimuth_deg,
        "first_gate_m": 1000,
        "gate_spacing_m": 1000,
    }
    return {
        **volume,
        "ray_no": ray_no,
        **geometry,
        "reflectivity": reflectivity,
        **values,
    }


def ground(
    elevations: Iterable[Iterable[float | None]], row0: int = 0, col0: int = 0
) -> list[Row]:
    return [
        {"row_idx": row0 + i, "col_idx": col0 + j, "elev": elev}
        for i, grid_row in enumerate(elevations)
        for j, elev in enumerate(grid_row)
    ]


def gfs_path(cycle: datetime, fhr: int) -> str:
    return f"gfs/{cycle:%Y%m%d/%H}/gfs.t{cycle:%H}z.pgrb2.0p25.f{fhr:03d}"


def hrrr_path(cycle: datetime, fhr: int) -> str:
    return f"hrrr/{cycle:%Y%m%d/%H}/hrrr.t{cycle:%H}z.wrfsfcf{fhr:02d}.grib2"


def nexrad_path(scan_ts: datetime, station: str = "KTLX", version: str = "V06") -> str:
    return f"nexrad/{scan_ts:%Y/%m/%d}/{station}/{station}{scan_ts:%Y%m%d_%H%M%S}_{version}"


def asos_path(day: datetime, station: str = "KAAA") -> str:
    return f"asos/{station}/{station}_{day:%Y%m%d}_{day + timedelta(days=1):%Y%m%d}.csv"


def listed(path: str, **values: Any) -> Row:
    return {
        "bucket": "mirror",
        "path": path,
        "storage_type": "s3",
        "size_bytes": 10,
        "modified_at": at(),
        **values,
    }


def attempt(
    event_id: int, ts: datetime, success: bool, source: str = "goes", **values: Any
) -> Row:
    outcome = {"success": success, "latency_seconds": 1.0, "store_path": ""}
    return {"event_id": event_id, "source": source, "ts": ts, **outcome, **values}


def request(request_id: int, kind: str, ts: datetime = START, **values: Any) -> Row:
    return {"request_id": request_id, "ts": ts, "kind": kind, **values}


def sample(
    metric: str, ts: datetime, value: float, labels: str = "", **values: Any
) -> Row:
    return {
        "metric": metric,
        "job": "worker",
        "instance": "a:1",
        "labels": labels,
        "ts": ts,
        "value": value,
        **values,
    }


def log_line(line_id: int, line: str, ts: datetime = START, **values: Any) -> Row:
    origin = {"project": "main", "service": "celery-worker", "container": "/worker-1"}
    return {"line_id": line_id, "ts": ts, **origin, "line": line, **values}
