"""Helpers for telemetry series labels, stored as comma-separated ``name="value"`` pairs."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, printf, regexp_extract

from windrow.config.settings import Selector
from windrow.functions.columns import ColumnOrName, all_of, any_of, column, lookup

COUNTER_SUFFIXES = ("_total", "_sum", "_count")


def label(name: str, labels: ColumnOrName = "labels") -> Column:
    """Extract a label's value, or an empty string if absent. Skips whole pairs, so values may contain commas."""
    return regexp_extract(
        labels, rf'\A(?:[^"]*+"[^"]*+",)*?{re.escape(name)}="([^"]*)"', 1
    )


def is_counter(metric: ColumnOrName = "metric") -> Column:
    """Check by name suffix whether a metric is a counter (monotonic except for resets) rather than a gauge."""
    return any_of(column(metric).endswith(suffix) for suffix in COUNTER_SUFFIXES)


def matches_selector(selector: Selector) -> Column:
    """Check whether a sample matches the selector's metric name and labels."""
    return all_of(
        [
            col("metric") == selector.metric,
            *(label(name) == value for name, value in selector.labels.items()),
        ]
    )


def render_templates(key: ColumnOrName, templates: Mapping[str, str]) -> Column:
    """Render the template for each row's key, substituting ``{value}``, ``{job}``, ``{instance}`` and any label."""
    arg_positions: dict[str, int] = {}

    def to_printf_format(template: str) -> str:
        return "".join(
            text.replace("%", "%%")
            + (
                f"%{arg_positions.setdefault(name, len(arg_positions) + 1)}$s"
                if name
                else ""
            )
            for text, name, _, _ in string.Formatter().parse(template)
        )

    format_col = lookup(
        key, {name: to_printf_format(template) for name, template in templates.items()}
    )
    builtin_fields = {
        "value": expr("format_number(value, '0.##')"),
        "job": col("job"),
        "instance": col("instance"),
    }
    return printf(
        format_col,
        *(
            builtin_fields[name] if name in builtin_fields else label(name)
            for name in arg_positions
        ),
    )
