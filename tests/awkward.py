"""Generate a small dataset of edge cases that rarely occur together in real feeds.

All data is synthetic, including the malformed files and log lines. It covers timestamps on exact boundaries and
in a daylight-saving gap, cycles that do not start on the hour, coordinates at the antimeridian, prime meridian
and pole, a heavily skewed key, and duplicate rows in every table that allows them.
"""

from __future__ import annotations

import math
from itertools import count, product
from random import Random

from tests import builders as make
from tests.builders import CSV_HEADER, INF, NAN, DataFolder, Row, at
from windrow.config.feeds import MODELS, SOURCE_NAMES, VARIABLE_NAMES
from windrow.sources import tables

STATION_COORDS = {
    "KAAA": (39.6, -99.6),
    "KDAY": (51.6, 179.95),
    "KGMT": (51.4, -0.05),
    "PPOL": (89.7, 10.3),
}

LOG_TEXTS = (
    '{"levelname": "ERROR", "name": "jobs", "message": "ingest_gfs_cycle: \\"GFS\\" \\u00e9\\n", "created": 1.5}',
    ' {"message": " ", "levelname": "WARNING", "created": 1709942400.000001, "more": [{"name": "inner"}]} ',
    '{"levelname": "ERROR", "name": 7, "message": null, "created": "1709942400"}',
    '{"levelname": ["ERROR"], "message": {"a": 1}, "created": true}',
    '{"levelname": "error", "created": 253402300800}',
    '{"levelname": "\\u0045RROR", "created": -86400.25}',
    '{"levelname": "INFO", "created": 1.7e9}',
    '{"levelname": "INFO", "created": 1e300}',
    '{"levelname": "ERROR", "message": "cut of',
    '{"levelname": "ERROR"} and more',
    '{"levelname": "ERROR"},{"levelname": "ERROR"}',
    '[{"levelname": "ERROR"}]',
    "{'levelname': 'ERROR'}",
    "{}",
    "",
    'level=warn  msg="say \\"a=b\\" \\\\" bare url=/a?b=c level=late empty= LEVEL=x ',
    'a="never closed b=1',
    'a=1"x" b=2',
    'a="x"b=2',
    "only bare words",
    "bad-name=1",
    "a=é\tb=2",
    'status=1234 status=50 path=/404 status=503 "x" 200',
    '10.0.0.1 - - "GET /v1/500?x=1 HTTP/1.1" 404 12',
    '10.0.0.1 - - "POST /v1 HTTP/2" 200 7',
    "GFS download Timeout: permission DENIED",
    "Download FAILED in ingest_gfs_cycle with an Error",
    "health check debug",
)

MALFORMED_PATHS = (
    "gfs",
    "gfs/20240230/00/gfs.t00z.pgrb2.0p25.f000",
    "gfs/20240309/24/gfs.t24z.pgrb2.0p25.f000",
    "gfs/20240309/06/gfs.t00z.pgrb2.0p25.f000",
    "GFS/20240309/00/gfs.t00z.pgrb2.0p25.f000",
    "gfs/20240309/00/gfs.t00z.pgrb2.0p25.f000\n",
    "gfs/20240309/00/gfs.t00z.pgrb2.0p25.f０００",
    "hrrr/20240309/00/hrrr.t00z.wrfsfcf100.grib2",
    "nexrad/2024/03/09/KTLX/KTLX20240309_000060_V06",
    "nexrad/2024/03/09/KTLX/KTLX20240310_000000_V06",
    "nexrad/2024/03/09/KTLX/KFWS20240309_000000_V06",
    "nexrad/2024/03/09/KTLX/KTLX20240309_000000_V06_MDM",
    "asos/KAAA/KAAA_20240309_20241310.csv",
    "asos/kaaa/kaaa_20240309_20240310.csv",
    "goes/A/2023/366/00/OR_A-M6C01_G16_s20233660000000_e20233650000000_c20233650000000.nc",
    "goes/A/2024/366/00/OR_A-M6C01_G16_s20243660000000_e20243660000000_c20240000000000.nc",
    "goes/A/2024/366/01/OR_A-M6C01_G16_s20243660000000_e20243660000000_c20243660000000.nc",
    "notes/é " + "x" * 3000,
)


def write_edge_case_tables(folder: DataFolder, seed: int = 0) -> None:
    """Generate edge-case rows for every table and write them to the data folder."""
    random = Random(seed)
    generators = {
        tables.STATION_OBS: _generate_reports,
        tables.STATION_FILES: _generate_station_files,
        tables.FORECAST_BLOCKS: _generate_blocks,
        tables.ENSEMBLE_FORECASTS: _generate_ensembles,
        tables.SATELLITE_TILES: _generate_tiles,
        tables.RADAR_RAYS: _generate_rays,
        tables.TERRAIN_CELLS: _generate_terrain,
        tables.FILE_LISTING: _generate_listing,
        tables.INGEST_EVENTS: _generate_attempts,
        tables.SERVICE_REQUESTS: _generate_requests,
        tables.METRIC_SAMPLES: _generate_samples,
        tables.LOG_LINES: _generate_log_lines,
    }
    for table, generate_rows in generators.items():
        rows = generate_rows(random)
        if table not in (tables.STATION_FILES, tables.SERVICE_REQUESTS):
            rows += random.choices(rows, k=len(rows) // 10) + [random.choice(rows)] * 30
        random.shuffle(rows)
        folder.put(table, rows)


def _maybe_corrupt(
    random: Random, value: float, *invalid_values: float | None
) -> float | None:
    return (
        random.choice((None, NAN, *invalid_values)) if random.random() < 0.2 else value
    )


def _sample_noisy_values(
    random: Random, values: tuple[float, ...], length: int
) -> list[float | None]:
    return [_maybe_corrupt(random, random.choice(values)) for _ in range(length)]


def _generate_reports(random: Random) -> list[Row]:
    ids, rows = count(), []
    for station, (lat, lon) in STATION_COORDS.items():
        for _ in range(200 if station == "KAAA" else 35):
            hour = random.choice((*range(10), 23, 24, 26, 27, 120, 121))
            ts = at(
                hour,
                minutes=random.choice((0, 0, 20, 30, 59)),
                microseconds=random.choice((0, 0, 0, 1)),
            )
            values = {
                name: _maybe_corrupt(random, random.randint(-8, 280) / 4, INF, -INF)
                for name in VARIABLE_NAMES
            }
            values["precipitation"] = _maybe_corrupt(
                random, random.choice((0, 0, -0.01, 0.04, 0.25, 1.5)), INF
            )
            received_at = at(
                hour + random.choice((-1, 1, 3, 30)), microseconds=random.choice((0, 1))
            )
            position = random.choice(
                [{"lat": lat, "lon": lon}] * 8
                + [{"lat": lat}, {"lat": lat - 0.3, "lon": lon}]
            )
            rows.append(
                make.report(
                    next(ids),
                    ts,
                    station,
                    received_at=received_at,
                    **position,
                    **values,
                )
            )
    return [
        *rows,
        make.report(next(ids), at(), "lone é"),
        make.report(next(ids), at(), "", temperature=INF),
    ]


def _generate_station_files(random: Random) -> list[Row]:
    fields = (
        "1",
        " -2.50 ",
        "+.5e1",
        "70.",
        '"33"',
        "M",
        "T",
        "",
        "NaN",
        "Infinity",
        "1d",
        "1 2",
        "0x1",
        '"a, ""b"""',
    )
    times = [
        "2024-02-30 00:00",
        "2024-03-09 24:00",
        "2024-3-9 1:00",
        "2024-03-09T01:00",
        "2024-03-09 01:00:00",
        "",
    ]
    times += [
        f"{at(hour):%Y-%m-%d %H:%M}" for hour in (0, 1, 2, 26.5, 200, 201, 202)
    ] * 3 + [' "2024-03-09 05:00" ']
    file_names = ("KAAA_20240309_20240310.csv", "KAAA_20240310_20240311.csv")
    file_names += ("KNEW_x_y.csv", "plain.csv", "_.csv", "UNKNOWN_1")
    rows = []
    for file_id in range(30):
        header = random.sample(
            [*CSV_HEADER.split(","), "remark", "TMPF"], random.choice((6, 10, 11, 11))
        )
        lines = [
            ",".join(random.choice((name, f" {name} ", f'"{name}"')) for name in header)
        ]
        for _ in range(1200 if file_id == 7 else random.randint(0, 12)):
            line = [
                random.choice(times if name == "valid" else fields)
                for name in [*header, "surplus"]
            ]
            lines.append(",".join(line[: random.choice((0, 3, -1, -1, -1, -1, None))]))
        eol = random.choice(("\n", "\r\n"))
        content = {3: "", 4: "<html>\n<p>busy, try later</p>"}.get(
            file_id, eol.join(lines) + eol * (file_id % 3)
        )
        fetched_at = at(random.choice((48, 50, 72, 96)))
        rows.append(
            make.station_file(
                file_id, content, name=random.choice(file_names), fetched_at=fetched_at
            )
        )
    return rows


def _generate_blocks(random: Random) -> list[Row]:
    fields = {
        "TMP": (270, 280.5, 300),
        "UGRD": (0, 0, -4, 25),
        "VGRD": (0, 0, -3, 6),
        "PRATE": (0, 0, 2**-11, 2**-7),
        "APCP": (0, 1, 5, 30),
        "PRMSL": (101325,),
        "HGT": (5000,),
    }
    corners = (
        (50, 260),
        (38, 179),
        (38, 180),
        (38, 359),
        (38, 0),
        (0, 10),
        (35, 230),
        (70, 300),
    )
    rows = []
    for model, cycle, fhr, variable, (south, east) in product(
        MODELS, (0, 3, 6, 6.5, 24), (-1, 0, 1, 3, 18, 20, 385), fields, corners
    ):
        if random.random() < (0.6 if model == "gfs" else 0.2):
            size = MODELS[model].cells_per_degree
            level = random.choice((0,) * 8 + (850, 400))
            position = {
                "lat_idx0": south * size,
                "lon_idx0": east * size,
                "level_hpa": level,
            }
            cells = [
                _sample_noisy_values(random, fields[variable], size)
                for _ in range(size)
            ]
            rows.append(
                make.block(
                    variable,
                    0,
                    model,
                    cycle_ts=at(cycle),
                    fhr=fhr,
                    cells=cells,
                    **position,
                )
            )
    return rows


def _generate_ensembles(random: Random) -> list[Row]:
    values = {
        "temperature": (20, 32, 33.5, 60),
        "wind_speed": (0, 50, 51),
        "precipitation": (0, 0, 0.5, 1),
    }
    rows = []
    for station, cycle, fhr, variable in product(
        [*STATION_COORDS, "KNONE"], (0, 0.5, 3, 21, 24, 25), (0, 2, 3, 6), values
    ):
        members = _sample_noisy_values(
            random, values[variable], random.choice((0, 1, 2, 10, 10, 50))
        )
        rows.append(
            make.ensemble(
                variable, members, station=station, cycle_ts=at(cycle), fhr=fhr
            )
        )
    return rows


def _generate_tiles(random: Random) -> list[Row]:
    layouts = (
        ["Rad"],
        ["DQF", "CMI", "Rad"],
        ["radiance", "DQF"],
        [],
        ["DQF", "Rad_flags"],
    )
    rows = []
    for band, hour, created_minute, (y0, x0) in product(
        (None, 2, 13), (0, 26.5), (4, 5), ((496, 496), (400, 2080), (304, 2872))
    ):
        if random.random() < 0.8:
            layers = {
                name: lambda i, j: _maybe_corrupt(random, random.randint(0, 99))
                for name in random.choice(layouts)
            }
            rows.append(
                make.tile(
                    make.goes_path(band, at(hour), made=created_minute),
                    y0,
                    x0,
                    **layers,
                )
            )
    return rows


def _generate_rays(random: Random) -> list[Row]:
    sites = {"KTLX": (40.0, -100.0), "KNEAR": (39.5, -99.0)}
    sites |= {"KDAY": (51.5, -179.9), "K/é": (51.5, 0.1), "7": (88.5, -170)}
    rows = []
    for (station, (lat, lon)), hour in product(sites.items(), (0, 0.5, 1.9, 26.5)):
        is_empty = random.random() < 0.15
        for ray_no in range(14):
            n_gates = random.choice((0, 5, 30, 30))
            moments = [
                (
                    None
                    if is_empty or random.random() < 0.15
                    else _sample_noisy_values(random, values, n_gates)
                )
                for values in ((-5, 20, 40, 55.5), (0, 0, 1.5, -9), (0, 0.75, 3))
            ]
            azimuth = random.choice(
                (0, 90, 180, 270, random.uniform(0, 360), random.uniform(0, 360))
            )
            volume = {
                "station": station,
                "scan_ts": at(hour),
                "site_lat": lat,
                "site_lon": lon,
            }
            gates = {
                "first_gate_m": random.choice((0, 2000)),
                "gate_spacing_m": random.choice((100, 9000)),
            }
            rows.append(
                make.ray(
                    ray_no,
                    azimuth,
                    moments[0],
                    velocity=moments[1],
                    spectrum_width=moments[2],
                    **volume,
                    **gates,
                )
            )
    return rows


def _generate_terrain(random: Random) -> list[Row]:
    def sample_elevation(i: int, j: int) -> float | None:
        height = max(
            -3,
            math.floor(
                abs(j - 12 - 5 * math.sin(i / 3)) * 2 + (18 - i) + random.random()
            ),
        )
        return random.choice((None, NAN)) if random.random() < 0.03 else height

    rows = []
    for row0, col0 in ((181_238, 936_948), (0, 0), (138_230, 1_295_975)):
        rows += make.ground(
            [[sample_elevation(i, j) for j in range(25)] for i in range(25)], row0, col0
        )
    return [row for row in rows if random.random() < 0.97] + make.ground(
        [[5.0]], 9000, 9000
    )


def _generate_listing(random: Random) -> list[Row]:
    paths = [
        make.gfs_path(at(hour), fhr)
        for hour in (3, 6, 24, 26)
        for fhr in (0, 1, 384, 385)
    ]
    paths += [
        make.hrrr_path(at(hour), fhr) for hour in (0, 1, 2, 5, 26) for fhr in range(20)
    ]
    paths += [
        make.asos_path(at(24 * day), station)
        for day in range(5)
        for station in ("KAAA", "PPOL")
    ]
    paths += [
        make.nexrad_path(at(hour), version=v)
        for hour in (0, 1, 2.5, 26.5, 99)
        for v in ("V03", "V06")
    ]
    paths += [
        make.goes_path(band, at(hour), name)
        for band, hour, name in product(
            (None, 1, 16, 17),
            (0, 0.1, 0.2, 26.5),
            ("ABI-RadC", "A-M6", "ABI-RadM2", "F"),
        )
    ]
    return [
        make.listed(
            path,
            bucket=bucket,
            storage_type=random.choice(("s3", "local_tmp")),
            size_bytes=random.choice((None, 0, 7, 2**32)),
            modified_at=at(
                random.choice((0.75, 1.75, 10.5, 40)),
                microseconds=random.choice((0, 1)),
            ),
        )
        for bucket, fraction in (("mirror", 1.0), ("patchy", 0.3), ("junk", 0.0))
        for path in [
            *MALFORMED_PATHS,
            *(path for path in paths if random.random() < fraction),
        ]
    ] + [make.listed(make.gfs_path(at(3), 0), bucket="off-cycle")]


def _generate_attempts(random: Random) -> list[Row]:
    rows = []
    for event_id in random.sample(range(5000), 1100):
        source = random.choice(("nexrad",) * 6 + ("goes", "goes", "hrrr", "gfs", "GFS"))
        hour = random.choice((0, 1, 2, 3, 26, 27, 70))
        minute = random.choice((0, 0, 4.5, 10, 20, 31))
        ts = at(
            hour + (source == "hrrr"),
            minutes=minute,
            microseconds=random.choice((0, 0, 0, 120)),
        )
        details = {
            "feed": random.choice((None, "", "KTLX")),
            "latency_seconds": random.choice((0.5, 1, 30, 1800, 2000)),
            "download_seconds": random.choice((None, 5, 601)),
            "process_seconds": (
                None if source == "goes" else random.choice((None, 0, 10))
            ),
            "size_bytes": random.choice((None, 10**6, 10**11)),
            "error_type": random.choice((None, "", "OSError")),
            "error": random.choice((None, "", " ", '100% "é"\n', f"error {event_id}")),
        }
        rows.append(
            make.attempt(
                event_id,
                ts,
                "f" not in source.lower() and random.random() < 0.4,
                source,
                **details,
            )
        )
    return rows


def _generate_requests(random: Random) -> list[Row]:
    points = [(str(lat), str(lon)) for lat, lon in STATION_COORDS.values()] * 4
    points += [("90", "1e1"), (" 51.5°", "-180"), ("51.5", "180")]
    points += [(None, "1"), ("1", ""), (" ", "1"), ("NaN", "1")]
    points += [("90.1", "0"), ("0", "1e999"), (".e1", "0"), ("4e", "-.5")]
    bboxes = (
        "-101,39,-98.7,41",
        "-100,40,-100,41",
        "179,50,180,53",
        "-180,50,-179.5,53",
    )
    bboxes += ("-0.3, 51 ,.3°,52", "2,50,-2,53")
    bboxes += (
        "-1e9,-1e999,1e9,400",
        "-120,10,20,60",
        "-101,30,-80,45",
        None,
        "",
        "1,2,3",
        "1,2,3,4,",
        "1,2,x,4",
        " ",
    )
    feeds = (None, [], [None, "KAAA"], ["", "tlx"], ["aaa", "KAAA", "ppol", " KAAA"])
    feeds += (["16"], ["KTLX"], ["KDAY", "KAAA"] * 2)
    rows = []
    for request_id in range(420):
        kind = ("forecast", "radar", "ingest", "ingest", "watch", "Forecast")[
            request_id % 6
        ]
        lat, lon = random.choice(points)
        params = {
            "place": random.choice((None, "home")),
            "lat": lat,
            "lon": lon,
            "bbox": random.choice(bboxes),
            "source": random.choice((*SOURCE_NAMES, *SOURCE_NAMES, None, "GFS")),
            "bucket": random.choice(("mirror", "mirror", "patchy", None)),
            "feeds": random.choice(feeds),
            "variable": random.choice((*VARIABLE_NAMES, None, "Temperature")),
            "threshold": random.choice((0, 0.25, 30, -INF, NAN, None)),
        }
        ts = at(random.choice((-1, 0, 0.5, 1.95, 4.99, 5, 6, 6.5, 23.5, 26.5, 27)))
        rows.append(make.request(request_id, kind, ts, **params))
    return rows


def _generate_samples(random: Random) -> list[Row]:
    root_labels = 'device="a",mountpoint="/"'
    ambiguous_labels = 'device=",mountpoint=",mountpoint="/,x"'
    task_labels = [
        f'status="{status}",task_name="ingest_gfs_cycle"'
        for status in ("success", "failure")
    ]
    task_labels.append('status="failure"')
    counters = {
        "weather_task_total": (task_labels, (0, 0, 1, 9)),
        "weather_download_total": (
            [f'source="gfs",status="{status}"' for status in ("success", "failure")],
            (0, 1, 4),
        ),
        "weather_errors_total": (
            ['component="a,b",error_type="OSError"', ""],
            (0, 15, 200),
        ),
        "weather_files_processed_total": (['format="zarr",source="gfs"'], (0, 2)),
        "node_cpu_seconds_total": (
            ['cpu="0",mode="idle"', 'cpu="1",mode="idle"', 'xmode="idle"'],
            (0, 0.125, 14),
        ),
    }
    for direction, stat in product(("receive", "transmit"), ("errs", "bytes")):
        counters[f"node_network_{direction}_{stat}_total"] = (
            ['device="eth0"'],
            (0, 75, 300),
        )
    for operation, labels in (
        ("download", ['source="gfs"']),
        ("processing", [""]),
        ("task", task_labels[:2]),
    ):
        counters[f"weather_{operation}_duration_seconds_sum"] = (labels, (0, 300, 4000))
        counters[f"weather_{operation}_duration_seconds_count"] = (labels, (0, 1, 1))
    gauges = {
        "up": ([""], (0, 0, 1)),
        "weather_active_workers": ([""], (0, 1, 2)),
        "weather_queue_depth": (['queue_name="q"'], (100, 101, 501)),
        "weather_qc_pass_rate": (['source="asos"'], (49, 50, 80)),
        "weather_storage_used_bytes": (
            ['storage_type="local_tmp"', 'storage_type="s3"'],
            (100 * 2**30, 2**40),
        ),
        "redis_connected_clients": ([""], (100, 101)),
        "redis_memory_used_bytes": ([""], (0, 80, 81)),
        "redis_memory_max_bytes": ([""], (0, 100, 100)),
        "node_memory_MemAvailable_bytes": ([""], (1, 5, 20)),
        "node_memory_MemTotal_bytes": ([""], (0, 100, 100)),
        "node_filesystem_avail_bytes": ([root_labels, ambiguous_labels], (1, 19, 61)),
        "node_filesystem_size_bytes": ([root_labels, ambiguous_labels], (100,)),
    }
    rows = []
    for metric, (label_sets, levels) in (counters | gauges).items():
        for labels, job in product(
            label_sets,
            ("redis", "prometheus", "node") if metric == "up" else ("worker",),
        ):
            elapsed_seconds = 0
            value = 0.0
            level = random.choice(levels)
            while elapsed_seconds < 2 * 3600:
                level = random.choice(levels) if random.random() < 0.04 else level
                value = (
                    value + level
                    if metric in counters and random.random() > 0.02
                    else level
                )
                ts = at(
                    25.5,
                    seconds=elapsed_seconds,
                    microseconds=random.choice((0, 0, 1, 250_000)),
                )
                reported_value = (
                    random.choice((NAN, INF)) if random.random() < 0.03 else value
                )
                rows.append(make.sample(metric, ts, reported_value, labels, job=job))
                elapsed_seconds += random.choices(
                    (15, 30, 285, 300, 4000), (150, 40, 1, 2, 0.5)
                )[0]
    return rows


def _generate_log_lines(random: Random) -> list[Row]:
    services = (
        ("celery-worker",) * 12
        + ("backend",) * 4
        + ("frontend", None, "", "é/..", *"abcdefghijk")
    )
    rows = []
    for line_id in range(700):
        origin = {
            "project": random.choice((None, "", "main", "main")),
            "service": random.choice(services),
            "container": random.choice((None, "", "/", "/one", "//two", "three")),
        }
        ts = at(
            25.5,
            minutes=random.choice((0, 1, 4.5, 5, 29, 30, 45, 70)),
            microseconds=random.choice((0, 1)),
        )
        rows.append(make.log_line(line_id, random.choice(LOG_TEXTS), ts, **origin))
    long_lines = (
        'a="' + "x\\\\" * 20_000 + '"' + " k=v" * 20_000,
        '{"message": "' + "é" * 100_000 + '"}',
    )
    return rows + [
        make.log_line(-i, line, at(26)) for i, line in enumerate(long_lines, start=1)
    ]
