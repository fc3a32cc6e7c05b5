"""Parity tests between the SQL functions and their column function equivalents."""

from pyspark.sql.functions import expr, lit

from tests.builders import INF, NAN, at, create_df
from windrow.config.feeds import long_name
from windrow.functions import (
    cycles,
    feed_paths,
    geo,
    numbers,
    sql_functions,
    times,
    units,
)

INPUT_SCHEMA = (
    "x double, y double, text string, model string, ts timestamp_ntz, fhr int"
)


def test_sql_functions_match_column_functions_without_python_udfs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    sql_functions.register(session, prefix="w_")
    values = [300.1, -40.0, 0.0, NAN, INF, None, 1013.25]
    texts = ["tlx", "PHNL", "", None, "k é"]
    models = ["gfs", "hrrr", "x"]
    inputs = [
        (
            values[i % 7],
            values[i // 7 % 7],
            texts[i % 5],
            models[i % 3],
            at(i / 3),
            i - 5,
        )
        for i in range(160)
    ]
    cases = {
        **{
            name: (getattr(units, name), "x")
            for name in sql_functions.FUNCTIONS
            if hasattr(units, name)
        },
        "finite": (numbers.finite, "x"),
        "magnitude": (geo.magnitude, "x, y"),
        "wind_direction": (geo.wind_direction, "x, y"),
        "great_circle_km": (geo.great_circle_km, "x, y, y, fhr"),
        "station_id": (feed_paths.station_id, "text"),
        "long_name": (lambda _: lit(long_name("wind_speed")), "'wind_speed'"),
        "day_of_year_path": (lambda ts: times.format_date(ts, "yyyy/DDD"), "ts"),
        "valid_time": (cycles.valid_time, "ts, fhr"),
        "current_cycle": (cycles.current_cycle, "model, ts"),
        "next_publication_time": (cycles.next_publication_time, "model, ts"),
    }
    equality_checks = (
        expr(f"w_{name}({arguments})")
        .eqNullSafe(function(*arguments.split(", ")))
        .alias(name)
        for name, (function, arguments) in cases.items()
    )
    comparison_df = (
        create_df(session, INPUT_SCHEMA, inputs).repartition(1).select(*equality_checks)
    )
    assert comparison_df.toArrow().to_pydict() == dict.fromkeys(
        sql_functions.FUNCTIONS, [True] * len(inputs)
    )
    assert "Python" not in comparison_df._jdf.queryExecution().executedPlan().toString()
