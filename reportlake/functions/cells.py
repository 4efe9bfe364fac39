"""Expressions over ``cells``, the string array that represents a sheet row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportlake.layouts import LABEL_COLS, NAME_COL
from reportlake.schemas import MEASURES

TOTAL = "total"
INSTITUTION = "institution"
TITLE = "title"
BLANK = "blank"

# Name cell prefix of a section total row, and the name of the grand total row.
TOTAL_PREFIX = "TOTAL"
GRAND_TOTAL = "TOTAL GENERAL"


def cell(index: Column | int, cells: str = "cells") -> Column:
    """Return the cell at a zero-based index, or an empty string if it is missing or null."""
    return F.coalesce(F.get(cells, index), F.lit(""))


def classify_row() -> Column:
    """Classify a body row of a standard sheet based only on its content."""
    name = cell(NAME_COL)
    measures = F.slice("cells", LABEL_COLS[0] + 1, len(LABEL_COLS) * len(MEASURES))
    return (
        F.when(name.startswith(TOTAL_PREFIX), TOTAL)
        .when(F.array_join(measures, "") != "", INSTITUTION)
        .when(name != "", TITLE)
        .otherwise(BLANK)
    )
