"""Look up the package's jobs and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from windrow import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return jobs_by_name


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_") and _is_job(member)
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def has_sql(name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return name in _find_sql_files()


def sql(name: str) -> str:
    """Return the DuckDB query that produces the same rows as the job, using views named after the input tables.

    The queries favour obvious correctness over speed. ``{{other}}`` expands to ``other.sql`` as a subquery.
    """
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{sql(match[1])})", query)


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
