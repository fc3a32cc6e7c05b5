"""Helpers for comparing a job's output with expected rows or with its reference SQL query."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from windrow import registry

FLOAT_TOLERANCE = 1e-7


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the tables in a data folder and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    elif columns:
        table = table.select(list(columns))
    return _sort_rows(_to_tuples(table))


def max_rows_per_partition(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = df.withColumn("_task", spark_partition_id()).toArrow()["_task"]
    return int(np.bincount(partition_ids.to_numpy()).max())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two collections of rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that a result has the same schema and rows as the reference SQL query registered under ``name``."""
    expected = run_sql(registry.sql(name), data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        result.schema.simpleString() == expected_schema.simpleString()
    ), f"{result} against {expected.schema}"
    assert_same_rows(
        _to_tuples(_to_sparse_raster(result.toArrow())),
        _to_tuples(_to_sparse_raster(expected)),
    )


def _to_sparse_raster(table: pa.Table) -> pa.Table:
    """Encode each raster row in ``cells``, if present, as its width and the indices and values of non-null cells."""
    if "cells" not in table.column_names:
        return table
    cells = table["cells"].combine_chunks()
    values = cells.flatten()
    offsets = cells.offsets.to_numpy()
    non_null_indices = np.flatnonzero(values.is_valid())
    sparse_offsets = np.searchsorted(non_null_indices, offsets).astype(np.int32)
    col_indices = non_null_indices - np.repeat(offsets[:-1], np.diff(sparse_offsets))
    lists = [
        pa.ListArray.from_arrays(sparse_offsets, items)
        for items in (col_indices, values.take(non_null_indices))
    ]
    sparse_cells = pa.StructArray.from_arrays(
        [cells.value_lengths(), *lists], ["width", "places", "values"]
    )
    return table.drop_columns("cells").append_column("cells", sparse_cells)


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(records, key=_sort_key)


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, value)
    return (1, value)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _is_close(list(got.items()), list(wanted.items()))
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=FLOAT_TOLERANCE, abs_tol=FLOAT_TOLERANCE
        )
    return got == wanted
