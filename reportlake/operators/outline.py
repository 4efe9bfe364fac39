"""Parse standard sheets by row content rather than row position.

Senders add and remove institutions without notice. Position-based parsing then silently returns
the wrong rows, whereas title and total rows still delimit the sections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.functions.cells import INSTITUTION, TITLE, TOTAL, cell, classify_row
from reportlake.layouts import LABEL_COLS, NAME_COL, SKIP_ROWS, STANDARD_LAYOUTS
from reportlake.operators.ordered import look_back, with_number_bands
from reportlake.operators.reshape import SHEET_KEYS, to_long
from reportlake.operators.skew import apply_by_group_size
from reportlake.schemas import REPORT_COLUMNS

# The body starts after the label row and the column header row.
_FIRST_BODY_ROW = SKIP_ROWS + 2


def with_roles(rows: DataFrame) -> DataFrame:
    """Filter to the standard sheets and add each row's ``role``, which is null above the body."""
    standard_rows = rows.filter(
        F.col("sheet").isin([layout.sheet for layout in STANDARD_LAYOUTS])
    )
    return standard_rows.withColumn(
        "role", F.when(F.col("row_idx") >= _FIRST_BODY_ROW, classify_row())
    )


def _reshape_with_section_titles(rows: DataFrame, long_sheets: bool) -> DataFrame:
    if long_sheets:
        rows = with_number_bands(rows, "row_idx")
    role = F.col("role")
    is_label_row = F.col("row_idx") == SKIP_ROWS
    forward_filled_df = look_back(
        rows,
        SHEET_KEYS,
        ["row_idx"],
        lasts={
            "labels": F.when(is_label_row, F.col("cells")),
            "heading": F.when(role == TITLE, cell(NAME_COL)).when(role == TOTAL, ""),
        },
    )
    institutions = forward_filled_df.filter(role == INSTITUTION).withColumns(
        {
            "tipo_entidad": F.nullif("heading", F.lit("")),
            "label_cols": F.lit(list(LABEL_COLS)),
        }
    )
    return to_long(institutions).select(
        *SHEET_KEYS, "row_idx", "label_col", *REPORT_COLUMNS
    )


def reshape_by_titles(rows: DataFrame) -> DataFrame:
    """Unpivot institution rows to long format, using the nearest preceding title as their type.

    A total row ends its section, so institutions between it and the next title have a null type.
    """
    return apply_by_group_size(
        with_roles(rows), SHEET_KEYS, _reshape_with_section_titles
    )
