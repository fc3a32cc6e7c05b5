"""Parse station CSV files using each file's own header.

Spark's CSV source applies one column order to all files, whereas station files reorder, omit and add
columns. This module resolves column positions from each file's header instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    trim,
    unix_seconds,
    when,
    xxhash64,
)

from windrow.config.feeds import STATION_VARIABLES, StationVariable, long_name
from windrow.functions.columns import ColumnOrName, column, evaluate_once, make_struct
from windrow.functions.numbers import decimal_number, floor_div
from windrow.functions.times import from_unix_seconds

TIME_COLUMN = "valid"
TRACE = "T"
UNKNOWN_STATION = "UNKNOWN"
FILE_COLUMNS = ("file_id", "file_name", "fetched_at")
LINE_KEY = ("file_id", "line_no")

# Lines are shuffled in batches of this size so that a very large file is parsed across multiple tasks.
LINES_PER_BUNDLE = 500

_FIELD_PATTERN = r',( *+"(?:[^"]++|"")*+" *+(?=,|\z)|[^,]*+)'


def read_station_folder(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read ``*.csv`` files from directories or globs into the ``station_files`` table schema."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    )
    return files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        from_unix_seconds(unix_seconds("modificationTime")).alias("fetched_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def has_station_id(file_name: ColumnOrName = "file_name") -> Column:
    """Return whether the file name has a station ID, which is the prefix before the first underscore."""
    return column(file_name).contains("_")


def parse_station_id(file_name: ColumnOrName = "file_name") -> Column:
    """Extract the station ID from the file name, defaulting to ``UNKNOWN``."""
    return when(
        has_station_id(file_name), substring_index(file_name, "_", 1)
    ).otherwise(UNKNOWN_STATION)


def parse_lines(
    station_files: DataFrame, trace_value: float | None = None
) -> DataFrame:
    """Parse each data line into a row with its file, station, ``valid_ts``, variables and ``reason``.

    ``reason`` is null for accepted lines and holds the rejection reason otherwise. A file with no data
    lines yields one rejected row, so no file is silently dropped. Values that are not decimal numbers
    become null, including the trace precipitation marker ``T`` unless ``trace_value`` is given.
    """
    has_all_fields = size("fields") >= col("layout.width")
    timestamped_df = (
        _explode_lines(_with_layout(station_files))
        .withColumn("fields", evaluate_once(_split_fields(col("line"))))
        .withColumn(
            "written_ts", evaluate_once(when(has_all_fields, _get_field(TIME_COLUMN)))
        )
        .withColumn(
            "valid_ts", evaluate_once(_parse_minute_timestamp(col("written_ts")))
        )
    )
    rejection_reason = (
        when(col("valid_ts").isNotNull(), None)
        .when(col("line").isNull(), "no_data_lines")
        .when(col(f"layout.{TIME_COLUMN}") < 0, "no_time_column")
        .when(trim("line") == "", "blank_line")
        .when(~has_all_fields, "too_few_fields")
        .otherwise("bad_time")
    )
    raw_values_df = timestamped_df.withColumns(
        {
            variable.name: _get_field(variable.csv_column)
            for variable in STATION_VARIABLES
        }
    )
    may_be_rejected = isnull("valid_ts") | ~has_station_id()
    return raw_values_df.select(
        *FILE_COLUMNS,
        parse_station_id().alias("station"),
        "line_no",
        when(may_be_rejected, col("line")).alias("line"),
        rejection_reason.alias("reason"),
        "valid_ts",
        *(_parse_value(variable, trace_value) for variable in STATION_VARIABLES),
    )


def require_station(lines_df: DataFrame) -> DataFrame:
    """Mark lines as rejected if their file name has no station ID."""
    return lines_df.withColumn(
        "reason", when(has_station_id(), col("reason")).otherwise("no_station")
    )


def accepted(lines_df: DataFrame) -> DataFrame:
    """Return the valid observations from the parsed lines."""
    return lines_df.where(col("reason").isNull()).drop("line_no", "line", "reason")


def rejected(lines_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, source file and rejection reason."""
    return lines_df.where(col("reason").isNotNull()).select(
        *FILE_COLUMNS, "line_no", "line", "reason"
    )


def _with_layout(station_files: DataFrame) -> DataFrame:
    """Split each file into ``lines`` and add ``layout``: the header's field count and each known column's index (or -1)."""
    content = replace("content", lit("\r\n"), lit("\n"))
    split_df = station_files.select(
        *FILE_COLUMNS, evaluate_once(split(content, "\n")).alias("lines")
    )
    header_df = split_df.withColumn(
        "names", evaluate_once(transform(_split_fields(get("lines", 0)), _unquote))
    )

    known_columns = [
        TIME_COLUMN,
        *(variable.csv_column for variable in STATION_VARIABLES),
    ]
    positions = {
        name: array_position("names", name).cast("int") - 1 for name in known_columns
    }
    return header_df.withColumn(
        "layout", evaluate_once(make_struct(width=size("names"), **positions))
    )


def _explode_lines(layout_df: DataFrame) -> DataFrame:
    """Explode files into one row per data ``line``. The header is line 1, and a trailing newline adds no extra line."""
    last_line_no = size("lines") - (element_at("lines", -1) == "").cast("int")
    first_line_no = col("bundle").cast("int") * LINES_PER_BUNDLE + 2
    batch_size = greatest(
        least(last_line_no - first_line_no + 1, lit(LINES_PER_BUNDLE)), lit(0)
    )
    last_batch_idx = greatest(floor_div(last_line_no - 2, LINES_PER_BUNDLE), lit(0))
    batches_df = layout_df.withColumn(
        "bundle", explode(sequence(lit(0), last_batch_idx))
    ).select(
        *FILE_COLUMNS,
        "layout",
        first_line_no.alias("first_no"),
        F.slice("lines", first_line_no, batch_size).alias("lines"),
    )
    return (
        batches_df.repartition("file_id", "first_no")
        .select(
            *FILE_COLUMNS,
            "layout",
            "first_no",
            posexplode_outer("lines").alias("offset", "line"),
        )
        .withColumn("line_no", col("first_no") + col("offset"))
    )


def _split_fields(line: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    """Strip padding and enclosing quotes. Inner quotes are left as is, since no column name, time or number has any."""
    return trim(
        when(
            field.contains('"'), regexp_replace(field, r'(?s)\A *"(.*)" *\z', "$1")
        ).otherwise(field)
    )


def _get_field(csv_column: str) -> Column:
    return _unquote(get("fields", col(f"layout.{csv_column}")))


def _parse_minute_timestamp(text: Column) -> Column:
    return when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def _parse_value(variable: StationVariable, trace_value: float | None) -> Column:
    value = decimal_number(variable.name)
    if trace_value is not None and variable.name == "precipitation":
        value = when(col(variable.name) == TRACE, float(trace_value)).otherwise(value)
    return value.alias(
        variable.name,
        metadata={"unit": variable.unit, "long_name": long_name(variable.name)},
    )
