"""Parse and build the mirror file paths for each feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    substring,
    substring_index,
    when,
)

from windrow.config.feeds import SOURCE_NAMES
from windrow.functions.columns import ColumnOrName, column, lookup, make_struct
from windrow.functions.times import format_date, format_hour, parse_time

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}\d{{4}}"
_SCAN_TIME = rf"{_YEAR}\d{{10}}"

# Path regex per source. Backreferences ensure that repeated path components match.
PATH_PATTERNS = {
    "gfs": rf"gfs/{_DATE}/(\d\d)/gfs\.t\1z\.pgrb2\.0p25\.f\d{{3}}",
    "hrrr": rf"hrrr/{_DATE}/(\d\d)/hrrr\.t\1z\.wrfsfcf\d\d\.grib2",
    "goes": (
        r"goes/([A-Za-z0-9-]+)/(\d{4})/(\d{3})/(\d\d)/OR_\1-M6(?:C\d\d)?_G\d\d"
        rf"_s(?=\2\3\4){_SCAN_TIME}_e{_SCAN_TIME}_c{_SCAN_TIME}\.nc"
    ),
    "nexrad": rf"nexrad/({_YEAR})/(\d\d)/(\d\d)/([A-Z0-9]+)/\4\1\2\3_\d{{6}}_V0[36]",
    "asos": rf"asos/([A-Z0-9]+)/\1_{_DATE}_{_DATE}\.csv",
}

# Path format strings per forecast model. The arguments are date, cycle hour and forecast hour.
_FORECAST_PATH_TEMPLATES = {
    "gfs": "gfs/%1$s/%2$s/gfs.t%2$sz.pgrb2.0p25.f%3$03d",
    "hrrr": "hrrr/%1$s/%2$s/hrrr.t%2$sz.wrfsfcf%3$02d.grib2",
}


def top_level_dir(path: ColumnOrName) -> Column:
    """Return the first path segment, or null if the path contains no slash."""
    return when(column(path).contains("/"), substring_index(path, "/", 1))


def parse_path(path: ColumnOrName, sources: Sequence[str] = SOURCE_NAMES) -> Column:
    """Parse a path into a struct of source, feed, data_ts, fhr, product, band, scan_end_ts and version.

    A path is well-formed if it matches the pattern of one of ``sources`` and all its dates and times
    are valid. For malformed paths, ``data_ts`` is null.
    """
    path = column(path)
    parsers = {
        "gfs": _parse_gfs_path,
        "hrrr": _parse_hrrr_path,
        "goes": _parse_goes_path,
        "nexrad": _parse_nexrad_path,
        "asos": _parse_asos_path,
    }
    return coalesce(
        *(
            when(path.rlike(rf"\A{PATH_PATTERNS[source]}\z"), parsers[source](path))
            for source in sources
        )
    )


def forecast_file_path(
    model: ColumnOrName, cycle_ts: ColumnOrName, fhr: ColumnOrName
) -> Column:
    """Build the file path for a model, cycle and forecast hour."""
    parts = format_date(cycle_ts, "yyyyMMdd"), format_hour(cycle_ts), fhr
    return lookup(
        model,
        {
            name: format_string(fmt, *parts)
            for name, fmt in _FORECAST_PATH_TEMPLATES.items()
        },
    )


def station_id(text: ColumnOrName) -> Column:
    """Normalize a user-entered station ID: uppercase it and prepend K unless it starts with K or P."""
    upper = F.upper(text)
    return when(substring(upper, 1, 1).isin("K", "P"), upper).otherwise(
        concat(lit("K"), upper)
    )


def _parse_gfs_path(path: Column) -> Column:
    """``gfs/20240228/06/gfs.t06z.pgrb2.0p25.f012``"""
    return _build_path_metadata(
        "gfs", _parse_time_at(path, 5, "yyyyMMdd/HH"), fhr=_parse_int_at(path, -3, 3)
    )


def _parse_hrrr_path(path: Column) -> Column:
    """Parse a path like ``hrrr/20240228/06/hrrr.t06z.wrfsfcf12.grib2``."""
    return _build_path_metadata(
        "hrrr", _parse_time_at(path, 6, "yyyyMMdd/HH"), fhr=_parse_int_at(path, -8, 2)
    )


def _parse_goes_path(path: Column) -> Column:
    """Parse a path like ``goes/{product}/...-M6C13_G16_s20240590651174_e20240590653557_c20240590654381.nc``."""
    start_ts, end_ts, created_ts = (
        _parse_time_at(path, pos, "yyyyDDDHHmmss") for pos in (-49, -33, -17)
    )
    return _build_path_metadata(
        "goes",
        when(end_ts.isNotNull() & created_ts.isNotNull(), start_ts),
        feed=substring(path, -53, 2),
        product=_folder(path, 2),
        band=when(
            substring(path, -58, 1) == "C", _parse_int_at(path, -57, 2)
        ).otherwise(0),
        scan_end_ts=end_ts,
    )


def _parse_nexrad_path(path: Column) -> Column:
    """Parse a path like ``nexrad/2024/02/28/KTLX/KTLX20240228_012600_V06``."""
    scan_ts = _parse_time_at(path, -19, "yyyyMMdd_HHmmss")
    return _build_path_metadata(
        "nexrad", scan_ts, feed=_folder(path, 5), version=substring(path, -3, 3)
    )


def _parse_asos_path(path: Column) -> Column:
    """Parse a path like ``asos/KJFK/KJFK_20240228_20240229.csv``."""
    start_date = _parse_time_at(path, -21, "yyyyMMdd")
    end_date = _parse_time_at(path, -12, "yyyyMMdd")
    return _build_path_metadata(
        "asos", when(end_date.isNotNull(), start_date), feed=_folder(path, 2)
    )


def _build_path_metadata(source: str, data_ts: Column, **overrides: Column) -> Column:
    defaults = {
        "feed": "",
        "fhr": None,
        "product": None,
        "band": None,
        "scan_end_ts": None,
        "version": None,
    }
    return make_struct(source=source, data_ts=data_ts, **{**defaults, **overrides})


def _folder(path: Column, depth: int) -> Column:
    return substring_index(substring_index(path, "/", depth), "/", -1)


def _parse_int_at(path: Column, pos: int, length: int) -> Column:
    """Parse the integer at 1-based position ``pos``. Negative positions count from the end."""
    return substring(path, pos, length).try_cast("int")


def _parse_time_at(path: Column, pos: int, pattern: str) -> Column:
    return parse_time(substring(path, pos, len(pattern)), pattern)
