"""Filters and parsers for raw log lines.

The regexes use possessive quantifiers to keep run time and stack usage linear on very long lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    substr,
    substring_index,
    when,
    xxhash64,
)

from windrow.config.settings import LogSearch
from windrow.functions.columns import ColumnOrName, all_of, column

# Schema of a JSON log line. Fields are read as variants to distinguish 7 from "7".
JSON_LOG_SCHEMA = "levelname variant, name variant, message variant, created variant"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_LOGFMT_TOKEN = r'[A-Za-z0-9_]++(?:=(?:"(?:[^"\\]++|\\.)*+"|[^ "]*+))?+'
_LOGFMT_LINE = rf"(?s)\A *+(?:{_LOGFMT_TOKEN}(?: ++|\z))++\z"


def mentions(keywords: Sequence[str], line: ColumnOrName = "line") -> Column:
    """Check whether the line contains any of the keywords, ignoring ASCII case."""
    return column(line).rlike("(?i)" + "|".join(map(re.escape, keywords)))


def matches_search(search: LogSearch) -> Column:
    """Check whether a row's ``service`` and ``line`` pass all of the search's filters."""
    line = col("line")
    return all_of(
        [
            *([col("service") == search.service] if search.service is not None else []),
            *(line.contains(text) for text in search.has),
            *(~line.contains(text) for text in search.lacks),
            *([mentions(search.mentions)] if search.mentions else []),
            *(line.rlike(pattern) for pattern in search.matches),
            *(~line.rlike(pattern) for pattern in search.avoids),
        ]
    )


def parse_json_log(line: ColumnOrName = "line") -> Column:
    """Parse a line using ``JSON_LOG_SCHEMA``, returning null unless it is exactly one valid JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the line is wrapped in an array
    followed by a sentinel holding the line's hash. The sentinel is parsed as the second element only if the
    line has no trailing content.
    """
    line = column(line)
    line_hash = xxhash64(line)
    wrapped = concat(
        lit("["), line, lit(',{"_seal":'), line_hash.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{JSON_LOG_SCHEMA}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(array(parsed), lambda pair: get(pair, 1)["_seal"] == line_hash)
    return when(line.rlike(r"\A\s*+\{"), get(get(validated, 0), 0))


def json_string(field: ColumnOrName) -> Column:
    """Return a JSON field as a string, or null if it is missing or not a string."""
    return when(schema_of_variant(field) == "STRING", column(field).try_cast("string"))


def json_number(field: ColumnOrName) -> Column:
    """Return a JSON field as ``decimal(18, 6)``, or null if it is missing, non-numeric or at least 1e12 in magnitude."""
    is_number = ~schema_of_variant(field).isin("STRING", "BOOLEAN")
    return when(is_number, column(field).try_cast("decimal(18, 6)"))


def is_logfmt(line: ColumnOrName = "line") -> Column:
    """Check whether the line contains only ``name`` and ``name=value`` tokens, at least one with a value."""
    return column(line).contains("=") & column(line).rlike(_LOGFMT_LINE)


def logfmt_tokens(line: ColumnOrName = "line") -> Column:
    """Split a logfmt line into tokens, preserving their order."""
    return regexp_extract_all(line, lit(f"(?s){_LOGFMT_TOKEN}"), 0)


def logfmt_field(token: ColumnOrName) -> Column:
    """Extract the field name from a logfmt token."""
    return substring_index(token, "=", 1)


def logfmt_value(token: ColumnOrName) -> Column:
    """Extract a logfmt token's value, unquoted and unescaped. A bare name yields an empty string."""
    raw_value = substr(token, length(logfmt_field(token)) + 2)
    return when(
        raw_value.startswith('"'), regexp_replace(raw_value, r'(?s)\\(.)|"', "$1")
    ).otherwise(raw_value)


def http_status(line: ColumnOrName = "line") -> Column:
    """Extract the first three-digit status code after ``status=`` or a quoted request, or null if there is none."""
    return regexp_extract(line, r'(?:status=|" )([0-9]{3})(?![0-9])', 1).try_cast("int")
