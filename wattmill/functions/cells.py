"""Parse string cells into typed values. All functions return null for malformed input instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    forall,
    isnotnull,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

# Publishers mark missing values with an empty string, a hyphen or a full-width hyphen.
NULL_MARKERS = ("", "-", "－")

_PLAIN_NUMBER_PATTERN = r"\A[-.0-9]{1,30}+(?<=[0-9])\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}(?:/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{1,2}"
_TIME_LABEL_PATTERN = r"([01][0-9]|2[0-3]|24(?=:00)):([0-5][0-9])"
_UPDATE_TIME_PATTERN = rf"({_DATE_PATTERN})\s+([01]?[0-9]|2[0-3]):([0-5]?[0-9])"


def text(cell: Column) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def number(cell: Column) -> Column:
    """Parse a finite double, ignoring commas and whitespace.

    The format is validated first because a cast alone would also accept ``1d``, ``0x1p3`` and ``NaN``.
    Nearly all cells contain only digits, a decimal point and a sign, and can safely be cast directly.
    """
    cleaned = regexp_replace(cell, r"(?U)[,\s]", "")
    value = when(cleaned.rlike(_DECIMAL_PATTERN), cleaned.try_cast("double"))
    return when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell.try_cast("double")).when(
        F.abs(value) < float("inf"), value
    )


def date(cell: Column) -> Column:
    """Parse a valid date in ``Y/m/d`` or ``Y-m-d`` format, with or without zero padding."""
    return _to_date(_extract_group(cell, f"({_DATE_PATTERN})", 1))


def code_minutes(cell: Column, step_minutes: Column | int = 30) -> Column:
    """Convert a slot code to minutes after midnight. Code 1 is midnight, and codes may roll over into later days."""
    return (_extract_group(cell, "([0-9]{1,4})", 1).try_cast("int") - 1) * step_minutes


def label_minutes(cell: Column) -> Column:
    """Convert an ``HH:MM`` label to minutes after midnight, ignoring ``[kWh]``. ``24:00`` means end of day."""
    label = replace(cell, lit("[kWh]"))
    fallback_minutes = _extract_group(label, _TIME_LABEL_PATTERN, 1).try_cast(
        "int"
    ) * 60 + _extract_group(label, _TIME_LABEL_PATTERN, 2).try_cast("int")
    fast_path_minutes = cell.substr(1, 2).try_cast("int") * 60 + cell.substr(
        4, 2
    ).try_cast("int")
    return when(cell.rlike(rf"\A{_TIME_LABEL_PATTERN}\z"), fast_path_minutes).otherwise(
        fallback_minutes
    )


def update_time(cell: Column) -> Column:
    """Parse a date followed by whitespace and ``H:M`` into a timestamp without a time zone."""
    day, hour, minute = (
        _extract_group(cell, _UPDATE_TIME_PATTERN, index) for index in (1, 2, 3)
    )
    time_of_day = make_dt_interval(
        hours=hour.try_cast("int"), mins=minute.try_cast("int")
    )
    return _to_date(day).cast("timestamp_ntz") + time_of_day


def composite_code(parts: Column) -> Column:
    """Join an array of strings with ``|``. If any element is null, return null instead of skipping it."""
    return when(forall(parts, isnotnull), array_join(parts, "|"))


def _extract_group(cell: Column, pattern: str, index: int) -> Column:
    """Extract a capture group if the pattern matches the whole trimmed cell; otherwise return an empty string."""
    return regexp_extract(cell, rf"(?U)\A\s*{pattern}\s*\z", index)


def _to_date(day: Column) -> Column:
    return replace(day, lit("/"), lit("-")).try_cast("date")
