"""Typed loaders for the TOML settings. Each accepts an optional path that overrides the packaged file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class Limits:
    """Quality-control limits for one variable. Unset limits are not checked."""

    max_change: float | None = None
    minimum: float | None = None


@dataclass(frozen=True)
class LogSearch:
    """Log line filters, combined with AND; see ``log_searches.toml``."""

    service: str | None = None
    has: Sequence[str] = ()
    lacks: Sequence[str] = ()
    mentions: Sequence[str] = ()
    matches: Sequence[str] = ()
    avoids: Sequence[str] = ()


@dataclass(frozen=True)
class Selector:
    """A time series selector that matches on metric name and label values."""

    metric: str
    labels: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Signal:
    """A value derived from telemetry at every evaluation tick; see ``alert_rules.toml``."""

    name: str
    kind: str
    first: Selector
    second: Selector | None = None
    by: str | None = None
    window_minutes: int = 5


@dataclass(frozen=True)
class AlertRule:
    """A threshold condition on a signal that must hold for ``hold_minutes`` before the alert fires."""

    alert: str
    signal: Signal
    hold_minutes: int
    severity: str
    component: str
    message: str
    job: str | None = None
    above: float | None = None
    below: float | None = None
    equals: float | None = None

    def __post_init__(self) -> None:
        if (
            sum(
                threshold is not None
                for threshold in (self.above, self.below, self.equals)
            )
            != 1
        ):
            raise ValueError(
                f"Rule {self.alert} needs exactly one of above, below and equals."
            )


def qc_limits(path: str | None = None) -> dict[str, Limits]:
    """Load the quality-control limits, keyed by station variable."""
    return {
        variable: Limits(**limits)
        for variable, limits in _load_toml("qc_limits.toml", path).items()
    }


def keep_cycles(path: str | None = None) -> dict[str, int]:
    """Load the number of cycles to retain, keyed by source."""
    return _load_toml("retention.toml", path)["keep_cycles"]


def forecast_hours(path: str | None = None) -> dict[str, list[int]]:
    """Load the forecast hours to ingest on request, keyed by model."""
    return _load_toml("forecast_hours.toml", path)["hours"]


def log_searches(path: str | None = None) -> dict[str, LogSearch]:
    """Load the saved log searches, keyed by name."""
    return {
        name: LogSearch(**filters)
        for name, filters in _load_toml("log_searches.toml", path).items()
    }


def alert_rules(path: str | None = None) -> list[AlertRule]:
    """Load the alert rules and resolve their signal references."""
    settings = _load_toml("alert_rules.toml", path)
    signals = {
        name: _parse_signal(name, entry) for name, entry in settings["signals"].items()
    }
    return [
        AlertRule(alert, **{**entry, "signal": signals[entry["signal"]]})
        for alert, entry in settings["rules"].items()
    ]


def _parse_signal(name: str, entry: Mapping[str, Any]) -> Signal:
    selectors = {
        operand: Selector(**entry[operand])
        for operand in ("first", "second")
        if operand in entry
    }
    return Signal(name, **{**entry, **selectors})


def _load_toml(resource_name: str, path: str | None) -> dict[str, Any]:
    file = Path(path) if path else resources.files(__package__) / resource_name
    return tomllib.loads(file.read_text(encoding="utf-8"))
