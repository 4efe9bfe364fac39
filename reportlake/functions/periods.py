"""Expressions for parsing dates and months from period labels."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheets store dates as the number of days since this epoch.
_SERIAL_EPOCH = datetime.date(1899, 12, 30)
_SERIAL_LABEL_PATTERN = r"^[0-9]{5}\.0\z"
_TEXT_LABEL_PATTERN = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def is_serial_label(label: Column) -> Column:
    """Check whether a label is an Excel serial date, such as ``44561.0``."""
    return label.rlike(_SERIAL_LABEL_PATTERN)


def period_date(label: Column) -> Column:
    """Parse a serial or ``dd/mm/yyyy`` label as a date. Return null for any other label."""
    serial_date = F.date_add(F.lit(_SERIAL_EPOCH), label.substr(1, 5).try_cast("int"))
    iso_text = F.concat_ws(
        "-", label.substr(7, 4), label.substr(4, 2), label.substr(1, 2)
    )
    return F.when(is_serial_label(label), serial_date).when(
        label.rlike(_TEXT_LABEL_PATTERN), iso_text.try_cast("date")
    )


def period_month(label: Column) -> Column:
    """Return the first day of the label's month, or null if the label is not a date."""
    return F.trunc(period_date(label), "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def local_time(timestamp: datetime.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, matching the type of ``received_at``.

    The value is independent of the system and session time zones.
    """
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
