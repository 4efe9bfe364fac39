"""Expressions for parsing balances, shares and ranks from report text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Marker that senders use when there is no value to report, and its replacement.
PLACEHOLDER = "- - -"
PLACEHOLDER_REPLACEMENT = "0"

_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"^ *+{_MANTISSA_PATTERN} *+\z"
_NUMBER_PATTERN = rf"^ *+{_MANTISSA_PATTERN}(?:[eE][+-]?[0-9]++)? *+\z"

# No decimal type can represent magnitudes outside these bounds.
_UNDERFLOW_THRESHOLD = 1e-40
_OVERFLOW_THRESHOLD = 1e40

_TOTAL_TYPE = DecimalType(20, 2)


def replace_marker(
    text: Column, marker: str = PLACEHOLDER, replacement: str = PLACEHOLDER_REPLACEMENT
) -> Column:
    """Replace every occurrence of the marker, even as a substring: ``5- - -`` becomes ``50``."""
    return F.replace(text, F.lit(marker), F.lit(replacement))


def is_number(text: Column) -> Column:
    """Check whether text is numeric: digits with an optional sign, decimal point and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def to_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse text as a decimal, rounding half away from zero. Return null if invalid or too large.

    Values in scientific notation are range-checked as doubles first, because exactly rescaling a
    value such as ``1e-999999999`` would stall or fail the task.
    """
    decimal_value = text.try_cast(decimal_type)
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(
        magnitude < _UNDERFLOW_THRESHOLD, F.lit(0).cast(decimal_type)
    ).when(magnitude < _OVERFLOW_THRESHOLD, decimal_value)
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), decimal_value).when(
        is_number(text), scientific
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive.

    Uses doubles, which preserve more digits than decimal division.
    """
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null unless ``whole`` is positive."""
    return ratio(part * 100, whole)


def total(amount: Column | str) -> Column:
    """Sum a group's balances, returning 0 if it has none."""
    return F.zeroifnull(F.sum(amount)).cast(_TOTAL_TYPE)
