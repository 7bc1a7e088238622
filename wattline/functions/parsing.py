"""Strict parsing of strings into typed values. Malformed input becomes null.

Spark's casts alone are too lenient for a price feed: they accept `12d` as a number and `2025` as
a date. Each string is therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from wattline.functions.numeric import finite_or_null

_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Allows surrounding spaces but not thousands separators."""
    return finite_or_null(_cast_if_matches(text, _NUMBER_PATTERN, "double"))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer. Allows surrounding spaces."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_date(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD` date."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` timestamp as `timestamp_ntz`."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if none is."""
    return coalesce(*(when(condition, name) for name, condition in checks.items()))
