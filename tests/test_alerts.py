"""Tests for counter rates and alert rules."""

import pytest
from tests.builders import at, sample
from tests.comparing import rows
from windrow.config import settings
from windrow.plans.telemetry import dashboards
from windrow.sources.tables import METRIC_SAMPLES

RULES = """
[signals.depth]
kind = "level"
first = { metric = "depth", labels = { queue = "main" } }

[rules.Deep]
signal = "depth"
above = 5
hold_minutes = 1
severity = "page"
component = "{queue}"
message = "{value} wait on {instance}"
"""


def test_counter_rates_handle_reset_and_long_gap(spark, data):
    values = {0: 100, 72 * 3600: 130, 72 * 3600 + 15: 4}
    data.put(
        METRIC_SAMPLES,
        [
            sample("x_total", at(seconds=second), value)
            for second, value in values.items()
        ],
    )
    rates = rows(
        dashboards.counter_rates(spark, data.path), "tick_ts", "increase", "n_resets"
    )
    assert rates[:2] == [(at(72), 30, 0), (at(72, seconds=30), 34, 1)]
    assert rates[9:] == [(at(72, seconds=270), 34, 1), (at(72, seconds=300), 4, 1)]
