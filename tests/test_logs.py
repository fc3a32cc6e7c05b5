"""Test log shipping, search, parsing and sampling. All log lines are synthetic."""

from collections import Counter
from datetime import datetime

from tests.builders import at, log_line
from tests.comparing import rows
from windrow.config.settings import LogSearch
from windrow.operators import logs
from windrow.plans.logs.shipping import log_shipping, log_thinning
from windrow.plans.logs.volume import log_error_alert
from windrow.sources.tables import LOG_LINES


def test_extracts_fields_only_from_well_formed_json_objects(data):
    texts = (
        '{"levelname": "Info", "name": 7, "message": "a\\tb", "created": 86400.0000016}',
        '{"message": "x", "created": "86400"}',
        '{"message": "x"}] tail',
        '{"message": "x"',
    )
    parsed_df = logs.parse_json_lines(
        data.put(LOG_LINES, [log_line(i, text) for i, text in enumerate(texts)])
    )
    assert rows(parsed_df, "line_id", "level", "logger", "message", "event_ts") == [
        (0, "Info", None, "a\tb", datetime(1970, 1, 2, microsecond=2)),
        (1, None, None, "x", at()),
        (2, None, None, texts[2], at()),
        (3, None, None, texts[3], at()),
    ]


def test_log_shipping_is_idempotent_across_restarts(spark, data, out):
    lines = [
        log_line(i, "text", at(12 * i), service=service)
        for i, service in enumerate(("api", None, "", "é/.."))
    ]
    for batch in (lines[:2] * 2, lines[1:], lines, []):
        data.put(LOG_LINES, batch)
        shipped_df = log_shipping(spark, data.path, out)
    assert rows(shipped_df, "line_id", "service") == [
        (0, "api"),
        (1, None),
        (2, ""),
        (3, "é/.."),
    ]


def test_parses_logfmt_fields(data):
    lines_df = data.put(
        LOG_LINES,
        [log_line(1, ' a="x \\"y\\"" b c= d=e=f a=again'), log_line(2, 'a=1 b="open')],
    )
    assert rows(logs.parse_logfmt_fields(lines_df)) == [
        (1, "a", 'x "y"'),
        (1, "b", ""),
        (1, "c", ""),
        (1, "d", "e=f"),
    ]


def test_searches_by_regex_and_ascii_case_insensitive_substring(data):
    texts = (
        "took 1200 ms",
        "took 1200 ms (cached)",
        "took 12 ms",
        "TASK.1",
        "tas\N{KELVIN SIGN}.1",
        "task-1",
    )
    searches = {
        "slow": LogSearch(matches=[r"\d{4} ms"], avoids=[r"\(.*\)"]),
        "task": LogSearch(mentions=["task.1"]),
    }
    matches_df = logs.search(
        data.put(LOG_LINES, [log_line(i, text) for i, text in enumerate(texts)]),
        searches,
    )
    assert rows(matches_df, "search", "line_id") == [("slow", 0), ("task", 3)]


def test_error_alert_fires_after_five_minutes_above_threshold(spark, data):
    errors_by_minute = {1: 3000, 2: 1, 6: 3001}
    timestamps = [
        at(minutes=minute)
        for minute, count in errors_by_minute.items()
        for _ in range(count)
    ]
    data.put(LOG_LINES, [log_line(i, "Error", ts) for i, ts in enumerate(timestamps)])
    states = [
        state
        for _, state in rows(log_error_alert(spark, data.path), "tick_ts", "state")
    ]
    assert states == ["inactive"] + ["pending"] * 5 + ["firing"] * 4


def test_samples_ten_percent_uniformly_regardless_of_row_order(spark, data):
    noisy_lines = [log_line(10 * i, "busy", project=f"p{i % 2}") for i in range(8000)]
    health_checks = [
        log_line(1, "Health check", service=None),
        log_line(2, "health check ok", service="api"),
    ]
    samples = []
    for lines in (noisy_lines + health_checks, (health_checks + noisy_lines * 2)[::-1]):
        data.put(LOG_LINES, lines)
        samples.append(rows(log_thinning(spark, data.path), "weight", "line_id"))
    assert samples[0] == samples[1]
    assert [row for row in samples[0] if row[0] != 10] == [(1, 1)]
    counts_by_project = Counter(line_id % 20 for _, line_id in samples[0][1:])
    assert all(
        abs(counts_by_project[project] - 400) < 5 * (0.09 * 4000) ** 0.5
        for project in (0, 10)
    )
