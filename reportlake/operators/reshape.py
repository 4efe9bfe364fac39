"""Reshape sectioned, multi-period sheets to long format by position.

``rows`` holds sheet rows (``workbook``, ``sheet``, ``row_idx``, ``cells``) from any number of
workbooks, and ``bands`` holds layouts in the ``report_layouts`` schema. Rows outside the bands are
filtered out before the only shuffle, so window partitions are bounded by the layout regardless of
sheet length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.cells import cell
from reportlake.layouts import NAME_COL
from reportlake.schemas import MEASURES, REPORT_COLUMNS

SHEET_KEYS = ["workbook", "sheet"]
PICKED_COLUMNS = [f"picked_{i}" for i in range(1 + len(MEASURES))]

_REPORT_ORDER = ("band_id", "label_col", "row_idx")


def find_rejected_sheets(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the sheets that fail layout validation, with the ``reason``.

    A band that extends past the end of a sheet is simply truncated. A missing label or title row,
    or too few columns, makes the values uninterpretable, so the entire sheet is rejected.
    """
    anchor_rows = F.array("skip_rows", F.col("skip_rows") + F.col("title_row"))
    requirements = bands.groupBy("sheet").agg(
        F.array_distinct(F.flatten(F.collect_set(anchor_rows))).alias("anchors"),
        (F.max(F.array_max("label_cols")) + len(MEASURES)).alias("width"),
    )
    n_anchors_found = F.count_if(F.array_contains("anchors", F.col("row_idx")))
    reason = F.when(F.max(F.size("cells")) < F.max("width"), "too_narrow").when(
        n_anchors_found < F.max(F.size("anchors")), "missing_label_or_title_row"
    )
    validation_df = (
        rows.join(requirements, "sheet")
        .groupBy(*SHEET_KEYS)
        .agg(reason.alias("reason"))
    )
    return validation_df.filter(F.col("reason").isNotNull())


def skip_preamble(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Join rows to their bands and drop the preamble. ``grid_row`` counts from the label row."""
    joined_df = rows.join(bands, "sheet")
    grid_df = joined_df.withColumn("grid_row", F.col("row_idx") - F.col("skip_rows"))
    return grid_df.filter(F.col("grid_row") >= 0)


def _is_data_row() -> Column:
    return (F.col("grid_row") - F.col("title_row")).between(1, F.col("n_rows"))


def slice_sections(grid_df: DataFrame) -> DataFrame:
    """Keep each band's institution rows, and the title and label rows that describe them."""
    return grid_df.filter(
        _is_data_row() | F.col("grid_row").isin(0, F.col("title_row"))
    )


def _value_from_grid_row(grid_row: Column, value: Column) -> Column:
    first_match = F.first(
        F.when(F.col("grid_row") == grid_row, value), ignorenulls=True
    )
    return first_match.over(Window.partitionBy(*SHEET_KEYS, "band_id"))


def attach_periods(sections: DataFrame) -> DataFrame:
    """Copy the cells of the label row onto all rows of each band, as ``labels``."""
    return sections.withColumn("labels", _value_from_grid_row(F.lit(0), F.col("cells")))


def attach_section_title(sections: DataFrame) -> DataFrame:
    """Copy each band's title onto all its rows, as ``tipo_entidad``."""
    return sections.withColumn(
        "tipo_entidad", _value_from_grid_row(F.col("title_row"), cell(NAME_COL))
    )


def unpivot_periods(rows: DataFrame) -> DataFrame:
    """Explode ``label_cols`` into one row per ``label_col`` and add the matching ``periodo``."""
    label_col = F.col("label_col")
    long_df = rows.withColumn("label_col", F.explode(F.array_distinct("label_cols")))
    return long_df.filter(label_col.isNotNull()).withColumn(
        "periodo", cell(label_col, "labels")
    )


def select_by_position(long_df: DataFrame) -> DataFrame:
    """Add ``picked_0`` to ``picked_3``: the name cell, then the three cells from ``label_col``."""
    positions = [
        NAME_COL,
        *(F.col("label_col") + offset for offset in range(len(MEASURES))),
    ]
    return long_df.withColumns(dict(zip(PICKED_COLUMNS, map(cell, positions))))


def name_by_position(long_df: DataFrame) -> DataFrame:
    """Rename the ``picked_*`` columns to ``banco`` and the three measure names."""
    return long_df.withColumnsRenamed(dict(zip(PICKED_COLUMNS, ("banco", *MEASURES))))


def to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot ``cells`` to one row per input row and period using ``labels`` and ``label_cols``."""
    return name_by_position(select_by_position(unpivot_periods(wide_df)))


def institution_rows(
    rows: DataFrame, bands: DataFrame, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Return the data rows of each band in wide format, with their labels and section title."""
    sections = slice_sections(skip_preamble(rows, bands)).repartition(*SHEET_KEYS)
    if rejected_df is not None:
        sections = sections.join(rejected_df, SHEET_KEYS, "left_anti")
    return attach_section_title(attach_periods(sections)).filter(_is_data_row())


def reshape(
    rows: DataFrame, bands: DataFrame, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Reshape all sheets not in ``rejected_df`` to long format, preserving extra input columns."""
    return to_long(institution_rows(rows, bands, rejected_df))


def with_report_order(long_df: DataFrame) -> DataFrame:
    """Add a zero-based ``row_no`` within each sheet, ordered by section, period and source row."""
    window = Window.partitionBy(*SHEET_KEYS).orderBy(*_REPORT_ORDER)
    return long_df.withColumn("row_no", F.row_number().over(window) - 1)


def collect_report_lines(long_df: DataFrame) -> DataFrame:
    """Collect each sheet's long-format rows into a ``lines`` array sorted in report order.

    The layout bounds the array size. Storing an array preserves the order however it is read back.
    """
    line = F.struct(*_REPORT_ORDER, *REPORT_COLUMNS)
    return long_df.groupBy(*SHEET_KEYS).agg(
        F.sort_array(F.collect_list(line)).alias("lines")
    )
