"""Operators for shipping, searching, parsing and counting container logs.

Log lines are projected to the required columns before deduplication, so the raw text is shuffled
only when it is part of the output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    row_number,
    size,
    struct,
    substr,
    to_date,
    when,
    xxhash64,
)

from windrow.config.settings import LogSearch
from windrow.functions import log_text
from windrow.functions.columns import (
    ColumnOrName,
    evaluate_once,
    aliased_columns,
    fill_null,
)
from windrow.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    from_unix_seconds,
    bucket_to_timestamp,
    time_bucket_ceil,
)
from windrow.operators.alerts import with_state
from windrow.operators.metrics import explode_over_window
from windrow.sources.tables import LOG_LINES

WORKER_SERVICE = "celery-worker"
WEB_SERVICES = ("backend", "frontend")
LEVEL_KEYWORDS = ("error", "warn", "info", "debug")
PROBLEM_LEVELS = ("ERROR", "WARNING")
PROBLEM_KEYWORDS = ("error", "exception", "fail")
RATE_WINDOW_MINUTES = 5


def stream_labels(*names: str) -> list[Column]:
    """Return label columns such as ``project`` and ``service``, with nulls replaced by the empty string."""
    return [fill_null(name, "").alias(name) for name in names]


def count_by(
    lines: DataFrame, *keys: ColumnOrName, count_as: str = "n_lines"
) -> DataFrame:
    """Count the distinct log lines per key."""
    deduped_df = LOG_LINES.once(lines, *keys).drop(*LOG_LINES.identity)
    return deduped_df.groupBy(*deduped_df.columns).agg(count("*").alias(count_as))


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Extract the level, logger, message and event time from JSON log lines. Non-JSON lines are retained."""
    container = col("container")
    return _with_parsed_json(lines).select(
        "line_id",
        "project",
        "service",
        *aliased_columns(
            container_name=when(container.startswith("/"), substr(container, lit(2))),
            level=log_text.json_string("json.levelname"),
            logger=log_text.json_string("json.name"),
            message=coalesce(log_text.json_string("json.message"), "line"),
            event_ts=coalesce(
                from_unix_seconds(log_text.json_number("json.created")), "ts"
            ),
            collected_date=to_date("ts"),
        ),
    )


def search(lines: DataFrame, searches: Mapping[str, LogSearch]) -> DataFrame:
    """Return one row per ``search`` and matching line. All searches run in a single pass."""
    matched_names = array(
        *(
            when(log_text.matches_search(filters), name)
            for name, filters in searches.items()
        )
    )
    matched_df = lines.withColumn(
        "searches", evaluate_once(array_compact(matched_names))
    ).where(size("searches") > 0)
    detail_cols = ("ts", "service", "line")
    deduped_df = LOG_LINES.once(matched_df, *detail_cols, "searches")
    return deduped_df.select(
        explode("searches").alias("search"), "line_id", *detail_cols
    )


def extract_regex_fields(
    lines: DataFrame, pattern: str, fields: Sequence[str]
) -> DataFrame:
    """Filter to lines matching ``pattern`` and extract its capture groups into the columns named by ``fields``."""
    groups = {
        name: regexp_extract("line", pattern, index)
        for index, name in enumerate(fields, start=1)
    }
    return lines.where(col("line").rlike(pattern)).withColumns(groups)


def summarise_json_problems(
    lines: DataFrame, service: str = WORKER_SERVICE
) -> DataFrame:
    """Count a service's JSON errors and warnings per project, hour, logger and level, with the latest message."""
    level = log_text.json_string("json.levelname")
    json_fields = aliased_columns(
        logger=fill_null(log_text.json_string("json.name"), ""),
        level=level,
        message=log_text.json_string("json.message"),
    )
    problems_df = _with_parsed_json(lines.where(col("service") == service)).where(
        level.isin(*PROBLEM_LEVELS)
    )
    last_message = max_by("message", struct("ts", "line_id"))
    return (
        LOG_LINES.once(problems_df, "ts", *stream_labels("project"), *json_fields)
        .groupBy("project", floor_time("ts", HOUR).alias("hour_ts"), "logger", "level")
        .agg(
            *aliased_columns(
                n_lines=count("*"), last_ts=F.max("ts"), last_message=last_message
            )
        )
    )


def parse_logfmt_fields(lines: DataFrame) -> DataFrame:
    """Parse logfmt lines into one row per line and ``field``, keeping the first ``value`` of a repeated field."""
    return (
        LOG_LINES.once(lines.where(log_text.is_logfmt()), "line")
        .select(
            "line_id", posexplode(log_text.logfmt_tokens()).alias("position", "token")
        )
        .groupBy("line_id", log_text.logfmt_field("token").alias("field"))
        .agg(log_text.logfmt_value(min_by("token", "position")).alias("value"))
    )


def count_http_statuses(
    lines: DataFrame, services: Sequence[str] = WEB_SERVICES
) -> DataFrame:
    """Count requests per web service, hour and HTTP status, with their share of the service's hourly total."""
    requests_df = (
        lines.where(col("service").isin(*services))
        .withColumn("status", evaluate_once(log_text.http_status()))
        .where(isnotnull("status"))
    )
    counts_df = count_by(
        requests_df,
        "service",
        floor_time("ts", HOUR).alias("hour_ts"),
        "status",
        count_as="n_requests",
    )
    share = col("n_requests") / F.sum("n_requests").over(
        Window.partitionBy("service", "hour_ts")
    )
    return counts_df.withColumns(
        {"share": share, "is_failure": col("status").between(400, 599)}
    )


def count_lines_by_level(lines: DataFrame) -> DataFrame:
    """Count lines containing a log level keyword anywhere in their text, per project, minute and JSON level."""
    parsed_df = _with_parsed_json(lines.where(log_text.mentions(LEVEL_KEYWORDS)))
    level = fill_null(log_text.json_string("json.levelname"), "")
    return count_by(
        parsed_df,
        *stream_labels("project"),
        *aliased_columns(minute_ts=floor_time("ts", MINUTE), level=level),
    )


def compute_service_rates(lines: DataFrame) -> DataFrame:
    """Compute lines per second over a trailing five-minute window, per project, service and minute boundary.

    The output has both the total rate and the average rate per container.
    """
    minute_counts_df = count_by(
        lines,
        *stream_labels("project", "service", "container"),
        time_bucket_ceil("ts", MINUTE).alias("tick"),
    )
    rate = col("n_lines") / (RATE_WINDOW_MINUTES * MINUTE)
    return (
        explode_over_window(minute_counts_df, RATE_WINDOW_MINUTES)
        .groupBy(
            "project", "service", bucket_to_timestamp("tick", MINUTE).alias("tick_ts")
        )
        .agg(
            *aliased_columns(
                n_lines=F.sum("n_lines"), n_containers=count_distinct("container")
            )
        )
        .withColumns({"rate": rate, "avg_container_rate": rate / col("n_containers")})
    )


def get_top_services(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` services by line count per project and hour, breaking ties by ascending name."""
    project, service = stream_labels("project", "service")
    hourly_counts_df = count_by(
        lines, project, floor_time("ts", HOUR).alias("hour_ts"), service
    )
    rank_window = Window.partitionBy("project", "hour_ts").orderBy(
        desc("n_lines"), "service"
    )
    return hourly_counts_df.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top_n
    )


def evaluate_error_alerts(
    lines: DataFrame, max_lines_per_second: float, hold_minutes: int
) -> DataFrame:
    """Compute the trailing five-minute error count, rate and alert state per project and minute boundary."""
    window_seconds = RATE_WINDOW_MINUTES * MINUTE
    errors_df = lines.where(log_text.mentions(["error"]))
    minute_counts_df = count_by(
        errors_df,
        *stream_labels("project"),
        time_bucket_ceil("ts", MINUTE).alias("tick"),
    )
    windowed_df = (
        explode_over_window(minute_counts_df, RATE_WINDOW_MINUTES)
        .groupBy("project", "tick")
        .agg(F.sum("n_lines").alias("n_errors"))
    )
    return with_state(
        windowed_df,
        ["project"],
        col("n_errors") > max_lines_per_second * window_seconds,
        hold_minutes,
    ).select(
        "project",
        bucket_to_timestamp("tick", MINUTE).alias("tick_ts"),
        "n_errors",
        (col("n_errors") / window_seconds).alias("rate"),
        "state",
    )


def filter_and_sample(
    lines: DataFrame, drop_text: str, noisy_service: str, keep_one_in: int
) -> DataFrame:
    """Drop lines containing ``drop_text`` and sample ``noisy_service``; ``weight`` is the inverse sampling rate.

    Sampling uses a hash of ``line_id``, so it is deterministic across runs and task retries.
    """
    weight = when(col("service") == noisy_service, keep_one_in).otherwise(1)
    sampled_df = lines.where(
        ~col("line").contains(drop_text) & (pmod(xxhash64("line_id"), weight) == 0)
    )
    return LOG_LINES.once(sampled_df, "ts", "service", "line", weight.alias("weight"))


def add_failure_context(
    failures: DataFrame, lines: DataFrame, window_seconds: int
) -> DataFrame:
    """Add the count and first ID of the worker error lines mentioning each ``task_name``, per ``window_start``.

    Failing task names are collected into one array per window, bounded by the small number of task types,
    so each log line joins to at most one row.
    """
    errors_df = lines.where(
        (col("service") == WORKER_SERVICE) & log_text.mentions(["error"])
    )
    failed_tasks_df = failures.groupBy("window_start").agg(
        collect_list("task_name").alias("task_names")
    )
    context_df = (
        LOG_LINES.once(errors_df, "ts", "line")
        .withColumn("window_start", floor_time("ts", window_seconds))
        .join(failed_tasks_df, "window_start")
        .withColumn(
            "task_name",
            explode(F.filter("task_names", lambda name: col("line").contains(name))),
        )
        .groupBy("task_name", "window_start")
        .agg(
            *aliased_columns(
                n_lines=count("*"),
                first_line_id=F.min(struct("ts", "line_id"))["line_id"],
            )
        )
    )
    return failures.join(context_df, ["task_name", "window_start"], "left").fillna(
        {"n_lines": 0}
    )


def _with_parsed_json(lines: DataFrame) -> DataFrame:
    return lines.withColumn("json", evaluate_once(log_text.parse_json_log()))
