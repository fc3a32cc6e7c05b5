"""Transformations for satellite files, which arrive as small tiles that each hold several variables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from windrow.functions.columns import evaluate_once, aliased_columns
from windrow.functions.feed_paths import parse_path
from windrow.functions.numbers import floor_div
from windrow.operators.grids import explode_matrix, matrix_nan_to_null

TILE_SIZE = 8
CHUNK_SIZE = 500
PIXELS_PER_DEGREE = 8
SCAN_KEY = ("product", "satellite", "scan_ts")
CHUNK = ("path", "variable", "chunk_y", "chunk_x")


def is_image_name(name: Column) -> Column:
    """Check whether a variable name denotes radiances or cloud and moisture imagery rather than, e.g., quality flags."""
    return name.contains("Rad") | name.contains("CMI")


def pick_images(tiles: DataFrame) -> DataFrame:
    """Extract each tile's image as ``variable`` and ``pixels`` (NaN as null), with metadata parsed from its path.

    The image is the first variable matching ``is_image_name``, falling back to the first variable. ``reason`` holds
    the rejection reason and is null for valid tiles.
    """
    image_variables = F.filter(
        "variables", lambda variable: is_image_name(variable["name"])
    )
    image = coalesce(get(image_variables, 0), get("variables", 0))
    reason = when(size("variables.name") == 0, "no_variables").when(
        isnull("file.data_ts"), "malformed_path"
    )
    return tiles.withColumns(
        {"file": evaluate_once(parse_path("path", ["goes"])), "image": image}
    ).select(
        "path",
        "y0",
        "x0",
        "file.product",
        "file.band",
        *aliased_columns(
            satellite=col("file.feed"),
            scan_ts=col("file.data_ts"),
            variable=col("image.name"),
            pixels=matrix_nan_to_null("image.pixels"),
            reason=reason,
        ),
    )


def accepted(images: DataFrame) -> DataFrame:
    """Return the valid tiles from the output of ``pick_images``."""
    return images.where(isnull("reason")).drop("reason")


def rejected(images: DataFrame) -> DataFrame:
    """Return the distinct invalid tiles from the output of ``pick_images``, with the rejection reason."""
    return (
        images.where(isnotnull("reason"))
        .select("path", "y0", "x0", "reason")
        .distinct()
    )


def in_chunks(images: DataFrame) -> DataFrame:
    """Add ``chunk_y`` and ``chunk_x`` to each tile, splitting tiles that cross a chunk boundary."""
    start, offset, length = {}, {}, {}
    for axis in "yx":
        tile_start = col(f"{axis}0")
        chunk_indices = sequence(
            floor_div(tile_start, CHUNK_SIZE),
            floor_div(tile_start + (TILE_SIZE - 1), CHUNK_SIZE),
        )
        images = images.withColumn(
            f"chunk_{axis}", explode(chunk_indices.cast("array<int>"))
        )
        chunk_start = col(f"chunk_{axis}") * CHUNK_SIZE
        start[axis] = greatest(tile_start, chunk_start)
        offset[axis] = start[axis] - tile_start
        length[axis] = (
            least(tile_start + TILE_SIZE, chunk_start + CHUNK_SIZE) - start[axis]
        )
    pixel_rows = F.slice("pixels", offset["y"] + 1, length["y"])
    cropped = transform(
        pixel_rows, lambda row: F.slice(row, offset["x"] + 1, length["x"])
    )
    pixels = when(least(*length.values()) < TILE_SIZE, cropped).otherwise(col("pixels"))
    # Use two projections: in a single one, the lambda would see the updated tile origin instead of the original.
    return images.withColumn("pixels", pixels).withColumns(
        {"y0": start["y"], "x0": start["x"]}
    )


def explode_to_pixels(images: DataFrame) -> DataFrame:
    """Explode each tile into one row per pixel with ``y``, ``x`` and ``value``."""
    return explode_matrix(images, "pixels", ("y0", "x0"), ("y", "x"))


def get_latest_tiles(images: DataFrame) -> DataFrame:
    """Deduplicate tiles by scan, band and position, keeping the one with the greatest path if a band was reissued.

    All columns except ``path`` and ``pixels`` must be functionally dependent on scan, band and position.
    """
    key_columns = [name for name in images.columns if name not in ("path", "pixels")]
    latest = images.groupBy(*key_columns).agg(
        max_by(struct("path", "pixels"), "path").alias("issue")
    )
    return latest.select(*key_columns, "issue.*")


def stack_bands(band_tiles: DataFrame) -> DataFrame:
    """Return one row per scan and pixel, with ``bands`` in ascending order and the corresponding ``band_values``.

    Whole tiles are stacked before being exploded into pixels. Band numbers have two digits, so a stack has at most
    100 layers.
    """
    layer = struct("band", flatten("pixels").cast("array<double>").alias("values"))
    stacks = band_tiles.groupBy(*SCAN_KEY, "y0", "x0").agg(
        sort_array(collect_list(layer)).alias("layers"),
        F.max(size(get("pixels", 0))).alias("width"),
    )
    pixels = stacks.withColumn(
        "at", explode(sequence(lit(0), size(get("layers", 0)["values"]) - 1))
    )
    return pixels.select(
        *SCAN_KEY,
        *aliased_columns(
            y=col("y0") + floor_div("at", col("width")).cast("int"),
            x=col("x0") + col("at") % col("width"),
            bands=col("layers.band"),
            band_values=transform(
                "layers", lambda entry: get(entry["values"], col("at"))
            ),
        ),
    )
