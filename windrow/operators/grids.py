"""Transformations on forecast fields, which arrive as square blocks of grid cells.

Filters, joins and shuffles operate on whole blocks, which are exploded into cells as late as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_max,
    array_size,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    flatten,
    get,
    isnan,
    isnotnull,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

from windrow.config.feeds import GFS, Domain, ForecastModel
from windrow.functions import geo, units
from windrow.functions.columns import ColumnOrName, any_of, column, aliased_columns
from windrow.functions.cycles import model_attribute, valid_time
from windrow.functions.numbers import floor_div, nan_to_null
from windrow.functions.times import HOUR, floor_time
from windrow.sources.tables import FORECAST_BLOCKS
from windrow.workspace import estimate_num_tasks

BLOCK_KEY = ("lat_idx0", "lon_idx0")
CELL = ("lat_idx", "lon_idx")
FIELD_KEY = ("cycle_ts", "fhr", "variable", "level_hpa")
CHUNK_KEY = (*FIELD_KEY, "chunk_lat", "chunk_lon")
SURFACE_LEVEL = 0


def filter_surface_blocks(
    blocks: DataFrame, *variables: str, model: ForecastModel | None = None
) -> DataFrame:
    """Return the surface-level blocks, optionally filtered by variables and model."""
    blocks = blocks.where(col("level_hpa") == SURFACE_LEVEL)
    if model:
        blocks = blocks.where(col("model") == model.name)
    return blocks.where(col("variable").isin(*variables)) if variables else blocks


def rejection_reason(model: ForecastModel) -> Column:
    """Return the reason a block falls outside the model's schedule, or null if it is valid."""
    is_scheduled = col("cycle_ts") == floor_time("cycle_ts", model.cycle_hours * HOUR)
    is_in_range = col("fhr").between(0, model.last_hour)
    return when(~is_scheduled, "unscheduled_cycle").when(
        ~is_in_range, "hour_out_of_range"
    )


def matrix_nan_to_null(matrix: ColumnOrName) -> Column:
    """Replace NaN with null in a 2D array. NaN sorts highest, so checking the maximum detects any NaN."""
    cleaned = transform(
        matrix,
        lambda row: transform(row, lambda value: nan_to_null(value).cast("float")),
    )
    return when(isnan(array_max(flatten(matrix))), cleaned).otherwise(column(matrix))


def in_chunks(blocks: DataFrame, model: ForecastModel) -> DataFrame:
    """Prepare blocks for storage: replace NaN with null and add the spatial chunk that fully contains each block."""
    return blocks.withColumns(
        {
            "cells": matrix_nan_to_null("cells"),
            "chunk_lat": floor_div("lat_idx0", model.chunk_rows).cast("int"),
            "chunk_lon": floor_div("lon_idx0", model.chunk_cols).cast("int"),
        }
    )


def compute_matrix_statistics(
    df: DataFrame, keys: Sequence[str], matrix_col: str, count_as: str
) -> DataFrame:
    """Compute the total count, null count, minimum, maximum and mean of the matrix elements for each key."""
    elements = df.select(
        *keys, explode(flatten(matrix_col).cast("array<double>")).alias("value")
    )
    return elements.groupBy(*keys).agg(
        count("*").alias(count_as),
        *aliased_columns(
            n_missing=count("*") - count("value"),
            min_value=F.min("value"),
            max_value=F.max("value"),
            mean_value=avg("value"),
        ),
    )


def explode_matrix(
    df: DataFrame,
    matrix_col: str,
    origin_cols: Sequence[str],
    index_cols: Sequence[str],
) -> DataFrame:
    """Explode a matrix into one row per element.

    The matrix and origin columns are replaced by the two ``index_cols`` and ``value``, with NaN converted to null.
    """
    matrix_rows = df.select("*", posexplode(matrix_col).alias("_i", "_line"))
    elements = matrix_rows.select("*", posexplode("_line").alias("_j", "_entry"))
    return elements.select(
        *(name for name in df.columns if name not in (matrix_col, *origin_cols)),
        (col(origin_cols[0]) + col("_i")).alias(index_cols[0]),
        (col(origin_cols[1]) + col("_j")).alias(index_cols[1]),
        nan_to_null(col("_entry").cast("double")).alias("value"),
    )


def explode_to_cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per cell, with ``lat_idx``, ``lon_idx`` and ``value`` replacing the block columns."""
    return explode_matrix(blocks, "cells", BLOCK_KEY, CELL)


def block_key_columns(cells_per_degree: int | Column) -> dict[str, Column]:
    """Return the key columns of the block that contains each row's cell."""
    return {
        origin: col(index) - pmod(index, lit(cells_per_degree))
        for origin, index in zip(BLOCK_KEY, CELL)
    }


def join_cell_attributes(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join a few attributes per GFS cell. They are broadcast because the grid has only 721 by 1,440 cells."""
    return df.join(broadcast(attributes), list(CELL), "left")


def lookup_cell_values(
    blocks: DataFrame, cells: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Return one row per model, cycle, forecast hour and requested cell, with a column per surface variable.

    ``cells`` must contain ``model``, ``lat_idx`` and ``lon_idx``, and may include ``cycle_ts`` as an extra join
    key. Requested cells are grouped by block, so each block is joined once regardless of how many points fall in
    it, and only those cells are extracted. Missing values are null.
    """
    block_size = model_attribute("model", "cells_per_degree")
    extra_keys = [name for name in cells.columns if name not in ("model", *CELL)]
    join_keys = ["model", *extra_keys, *BLOCK_KEY]
    # A block has at most 64 cells, so the requested cells fit in a 64-bit bitmask.
    bit_position = pmod("lat_idx", block_size) * block_size + pmod(
        "lon_idx", block_size
    )
    requested_blocks = (
        cells.withColumns({**block_key_columns(block_size), "_place": bit_position})
        .groupBy(*join_keys)
        .agg(expr("bit_or(shiftleft(1L, _place)) AS _marks"))
        .select(
            *join_keys,
            expr(
                "filter(sequence(0, 63), place -> getbit(_marks, place) = 1) AS _places"
            ),
        )
    )
    if not extra_keys:
        # Safe to broadcast: the global grid has 181 by 360 blocks, regardless of data volume.
        requested_blocks = broadcast(requested_blocks)
    offsets = floor_div("_place", block_size).cast("int"), col("_place") % block_size
    matched_cells = (
        filter_surface_blocks(blocks, *variables)
        .join(requested_blocks, join_keys)
        .withColumn("_place", explode("_places"))
        .withColumns(
            {
                index: col(origin) + offset
                for index, origin, offset in zip(CELL, BLOCK_KEY, offsets)
            }
        )
    )
    value = _entry("cells")
    return matched_cells.groupBy("model", "cycle_ts", "fhr", *CELL).agg(
        *(F.max(when(col("variable") == name, value)).alias(name) for name in variables)
    )


def pivot_variables(blocks: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pivot variables into columns, with one row per model, cycle, forecast hour, level and cell in any block.

    The pivot runs on whole blocks, which also deduplicates them. Missing values are null, and the block key
    columns are retained.
    """
    cells = blocks.groupBy("model", "cycle_ts", "fhr", "level_hpa", *BLOCK_KEY).agg(
        *(
            any_value(when(col("variable") == name, col("cells")), True).alias(name)
            for name in variables
        )
    )
    block_size = model_attribute("model", "cells_per_degree")
    for origin, index in zip(BLOCK_KEY, CELL):
        cells = cells.withColumn(
            index, explode(sequence(origin, col(origin) + block_size - 1))
        )
    return cells.withColumns({name: _entry(name) for name in variables})


def get_surface_cells(blocks: DataFrame) -> DataFrame:
    """Return temperature, wind and pressure for each model, cycle, forecast hour and surface cell."""
    cells_per_degree = model_attribute("model", "cells_per_degree")
    wind_speed = geo.magnitude("UGRD", "VGRD")
    return pivot_variables(
        filter_surface_blocks(blocks), ("TMP", "UGRD", "VGRD", "PRMSL")
    ).select(
        "model",
        "cycle_ts",
        "fhr",
        *CELL,
        *aliased_columns(
            valid_ts=valid_time(),
            **geo.cell_position(*CELL, cells_per_degree),
            temperature_c=units.kelvin_to_celsius("TMP"),
            temperature_f=units.kelvin_to_fahrenheit("TMP"),
            wind_mps=wind_speed,
            wind_kt=units.mps_to_knots(wind_speed),
            wind_mph=units.mps_to_mph(wind_speed),
            wind_direction=geo.wind_direction("UGRD", "VGRD"),
            pressure_inhg=units.hpa_to_inhg(col("PRMSL") / 100),
        ),
    )


def subset_domains(
    blocks: DataFrame,
    domains: Sequence[Domain],
    variables: Sequence[str],
    levels: Sequence[int],
    model: ForecastModel = GFS,
) -> DataFrame:
    """Return the cells within each domain's bounding box (inclusive), with the domain name in ``domain``."""
    cells_per_degree = model.cells_per_degree
    block_lon = geo.cell_position(*BLOCK_KEY, cells_per_degree)["lon"]
    intersects_domain = any_of(
        col("lat_idx0").between(
            int((89 - domain.north) * cells_per_degree),
            int((90 - domain.south) * cells_per_degree),
        )
        & geo.is_between_meridians(block_lon, domain.west - 1, domain.east)
        for domain in domains
    )
    filtered_blocks = blocks.where(
        (col("model") == model.name)
        & col("variable").isin(*variables)
        & col("level_hpa").isin(*levels)
    )
    cells = explode_to_cells(
        FORECAST_BLOCKS.once(filtered_blocks.where(intersects_domain))
    ).withColumns(geo.cell_position(*CELL, cells_per_degree))
    lat = col("lat")
    domain_names = (
        when(
            geo.is_between_meridians("lon", domain.west, domain.east)
            & lat.between(domain.south, domain.north),
            domain.name,
        )
        for domain in domains
    )
    domain_cells = cells.select(
        explode(array(*domain_names)).alias("domain"),
        *FIELD_KEY,
        *CELL,
        "lat",
        "lon",
        "value",
    )
    return domain_cells.where(isnotnull("domain"))


def with_valid_time(blocks: DataFrame) -> DataFrame:
    """Add ``valid_ts`` and its date, ``valid_date``."""
    return blocks.withColumns(
        {"valid_ts": valid_time(), "valid_date": to_date(valid_time())}
    )


def get_latest_values(blocks: DataFrame) -> DataFrame:
    """Return the non-null value from the latest cycle for each surface variable, cell and valid time (with its date).

    Blocks with the same location and valid time are co-partitioned before being exploded, so cells are never
    shuffled. The output is range-partitioned by model and valid time, with the partition count based on cell count.
    """
    surface_blocks = with_valid_time(filter_surface_blocks(blocks)).withColumn(
        "block", struct(*BLOCK_KEY)
    )
    n_partitions = estimate_num_tasks(
        surface_blocks, array_size("cells") * array_size("cells")
    )
    cells = explode_to_cells(
        surface_blocks.repartitionByRange(
            n_partitions, "model", "valid_ts", "variable", "block"
        )
    )
    return freshest(cells.where(isnotnull("value")), "block").drop("block")


def freshest(values: DataFrame, *further_keys: str) -> DataFrame:
    """Keep the latest cycle's row for each cell and valid time. Expects the schema of ``get_latest_values``."""
    return values.groupBy(
        "model", "valid_date", "variable", "valid_ts", *CELL, *further_keys
    ).agg(
        F.max("cycle_ts").alias("cycle_ts"),
        *(max_by(name, "cycle_ts").alias(name) for name in ("fhr", "value")),
    )


def by_valid_time(values: DataFrame) -> DataFrame:
    """Range-partition stored rows with the schema of ``get_latest_values`` into partitions of bounded size.

    All values of a variable for the same cell and valid time go to the same partition.
    """
    return values.repartitionByRange(
        estimate_num_tasks(values), "model", "valid_ts", "variable", *CELL
    )


def _entry(matrix_col: str) -> Column:
    """Return the block matrix element for the row's cell as a double, with NaN converted to null."""
    matrix_row = get(matrix_col, col("lat_idx") - col("lat_idx0"))
    return nan_to_null(get(matrix_row, col("lon_idx") - col("lon_idx0")).cast("double"))
