"""Expressions over one line of pipe-delimited text.

A field that starts with a double quote is quoted up to its closing quote. Inside it, pipes are
literal and a doubled quote is an escaped quote. Quotes anywhere else are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^|]*+'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the last field has an unclosed quote."""
    return line.contains('"') & line.rlike(
        rf"^(?:{_FIELD_PATTERN}\|)*+{_OPEN_QUOTE_PATTERN}\z"
    )


def has_fields(line: Column, min_fields: int) -> Column:
    """Check whether a line has at least ``min_fields`` fields, including empty ones."""
    return line.rlike(rf"^(?:{_FIELD_PATTERN}\|){{{min_fields - 1}}}")


def normalize_record(line: Column, max_fields: int) -> Column:
    """Close any unclosed quote and truncate the line to ``max_fields`` fields."""
    truncate_pattern = (
        rf"(?s)^((?:{_FIELD_PATTERN}\|){{{max_fields - 1}}}{_FIELD_PATTERN})\|.*"
    )
    repaired = F.when(ends_inside_quotes(line), F.concat(line, F.lit('"'))).otherwise(
        line
    )
    return F.regexp_replace(repaired, truncate_pattern, "$1")
