"""Static metadata for the five observation feeds."""

from __future__ import annotations

from typing import NamedTuple


class Source(NamedTuple):
    source: str
    name: str
    source_type: str
    resolution: str
    coverage: str
    update_frequency: str


# The published catalog of data sources.
SOURCES = (
    Source("gfs", "GFS (Global Forecast System)", "nwp", "0.25°", "Global", "6 hours"),
    Source(
        "hrrr", "HRRR (High-Resolution Rapid Refresh)", "nwp", "3 km", "CONUS", "1 hour"
    ),
    Source(
        "goes",
        "GOES-16/17 Satellite",
        "satellite",
        "0.5-2 km",
        "Western Hemisphere",
        "5-15 minutes",
    ),
    Source("nexrad", "NEXRAD Radar", "radar", "250 m - 1 km", "CONUS", "5 minutes"),
    Source(
        "asos",
        "ASOS (Automated Surface Observing System)",
        "ground",
        "Point observations",
        "US airports",
        "Hourly",
    ),
)
SOURCE_NAMES = tuple(entry.source for entry in SOURCES)

# Expected delivery interval per source. A source is stale after two intervals without a successful ingest.
EXPECTED_INTERVAL_MINUTES = {"gfs": 360, "hrrr": 60, "goes": 5, "nexrad": 5, "asos": 60}
STALENESS_THRESHOLD_SECONDS = {
    source: 2 * 60 * minutes for source, minutes in EXPECTED_INTERVAL_MINUTES.items()
}


class ForecastModel(NamedTuple):
    name: str
    cycle_hours: int
    last_hour: int
    publication_delay_minutes: int
    cells_per_degree: int
    chunk_rows: int
    chunk_cols: int


GFS = ForecastModel(
    "gfs",
    cycle_hours=6,
    last_hour=384,
    publication_delay_minutes=270,
    cells_per_degree=4,
    chunk_rows=180,
    chunk_cols=360,
)
HRRR = ForecastModel(
    "hrrr",
    cycle_hours=1,
    last_hour=18,
    publication_delay_minutes=45,
    cells_per_degree=8,
    chunk_rows=200,
    chunk_cols=200,
)
MODELS = {model.name: model for model in (GFS, HRRR)}

# Default variables and pressure levels for a regional subset of GFS. Level 0 is the surface.
DEFAULT_VARIABLES = ("TMP", "UGRD", "VGRD", "PRATE", "APCP")
DEFAULT_LEVELS_HPA = (0, 1000, 925, 850, 700, 500, 300, 250, 200, 100, 50, 10)


class Domain(NamedTuple):
    name: str
    west: float
    east: float
    south: float
    north: float


# Bounding boxes of the named regions, in degrees.
DOMAINS = {
    "CONUS": Domain("CONUS", -130, -60, 20, 55),
    "AK": Domain("AK", -180, -130, 50, 72),
    "HI": Domain("HI", -165, -150, 18, 25),
}


class StationVariable(NamedTuple):
    name: str
    csv_column: str
    unit: str
    metric_unit: str


# Variables measured by ground stations, with their source CSV columns and units.
STATION_VARIABLES = (
    StationVariable("temperature", "tmpf", "F", "celsius"),
    StationVariable("dewpoint", "dwpf", "F", "celsius"),
    StationVariable("wind_speed", "sknt", "kt", "mps"),
    StationVariable("wind_direction", "drct", "deg", "deg"),
    StationVariable("precipitation", "p01i", "in", "mm"),
    StationVariable("pressure", "mslp", "hPa", "hpa"),
    StationVariable("visibility", "vsby", "mi", "km"),
)
VARIABLE_NAMES = tuple(variable.name for variable in STATION_VARIABLES)


class RadarMoment(NamedTuple):
    name: str
    ray_column: str
    unit: str


RADAR_MOMENTS = (
    RadarMoment("reflectivity", "reflectivity", "dBZ"),
    RadarMoment("radial_velocity", "velocity", "m/s"),
    RadarMoment("spectrum_width", "spectrum_width", "m/s"),
)

# Satellite imager bands, named by type and central wavelength.
SATELLITE_BANDS = {
    1: "visible_0.47um",
    2: "visible_0.64um",
    3: "near_ir_0.86um",
    4: "near_ir_1.37um",
    5: "near_ir_1.6um",
    6: "near_ir_2.2um",
    7: "shortwave_ir_3.9um",
    8: "water_vapor_6.2um",
    9: "water_vapor_6.9um",
    10: "water_vapor_7.3um",
    11: "longwave_ir_8.4um",
    12: "longwave_ir_9.6um",
    13: "longwave_ir_10.3um",
    14: "longwave_ir_11.2um",
    15: "longwave_ir_12.3um",
    16: "longwave_ir_13.3um",
}

# Satellite scan domains, keyed by product name suffix.
SATELLITE_DOMAINS = {
    "C": "CONUS",
    "F": "FullDisk",
    "M1": "Mesoscale-1",
    "M2": "Mesoscale-2",
}

# Default feed per source, used when an ingestion request does not specify one.
DEFAULT_FEEDS = {"goes": "16", "nexrad": "KTLX"}


def long_name(name: str) -> str:
    """Return a variable's display name, e.g. ``Wind Speed`` for ``wind_speed``."""
    return " ".join(word.capitalize() for word in name.split("_"))
