"""Extract delivered workbooks into long-format reports in the WORKLOAD zone.

A workbook that cannot be extracted never blocks the others. Its name and the rejection reason are
recorded in a dataset in the QUARANTINE zone.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.execution import persisted, run_concurrently
from reportlake.layouts import STANDARD_LAYOUTS, Layout, build_layout_table
from reportlake.operators.reshape import (
    SHEET_KEYS,
    collect_report_lines,
    find_rejected_sheets,
    reshape,
    with_report_order,
)
from reportlake.schemas import REPORT_COLUMNS
from reportlake.sources.delimited import write_report
from reportlake.sources.workbooks import decode_sheets, decode_workbooks, fill_sheets
from reportlake.storage.lake import QUARANTINE, WORKLOAD, Lake
from reportlake.storage.scratch import materialize

logger = logging.getLogger(__name__)

REJECTED_WORKBOOKS = "refused_workbooks"
UNREADABLE_WORKBOOKS = "unreadable_workbooks"
REJECTED_SHEETS = "refused_sheets"

_EXTRACTABLE_STATUSES = ("ok", "cut_short")


def quarantine_rejected(lake: Lake, dataset: str, rejected_df: DataFrame) -> DataFrame:
    """Write rejected records to the QUARANTINE zone and log a warning if there are any."""
    quarantined_df = lake.write(QUARANTINE, dataset, rejected_df)
    if count := quarantined_df.count():
        logger.warning(
            "%d refused; they are named in %s", count, lake.path(QUARANTINE, dataset)
        )
    return quarantined_df


def scan_sheets(
    workbooks: DataFrame, lake: Lake, sheets: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows of the given sheets (all by default) and quarantine unreadable workbooks."""
    decoded_df = materialize(
        decode_workbooks(workbooks.select("workbook", "content"), sheets), "sheets"
    )
    quarantine_rejected(
        lake, UNREADABLE_WORKBOOKS, decoded_df.select("workbook", "problem").dropna()
    )
    return decoded_df.select(*SHEET_KEYS, "row_idx", "cells").filter(
        F.col("row_idx").isNotNull()
    )


def by_file_name(
    layouts: Sequence[Layout], value: Callable[[Layout], object]
) -> Column:
    """Return ``value(layout)`` for the layout matching a workbook's file name, or null if none does."""
    path = F.col("workbook")
    return F.coalesce(
        *(F.when(path.endswith(layout.file_name), value(layout)) for layout in layouts)
    )


def inspect_workbooks(
    workbooks: DataFrame, layouts: Sequence[Layout] = STANDARD_LAYOUTS
) -> DataFrame:
    """Decode the sheet expected for each workbook's file name and add a validation ``status``.

    A ``cut_short`` sheet is truncated within its last section and can still be extracted. Rows and
    cells are returned up to the maximum height and width of the layouts.
    """
    expected = partial(by_file_name, layouts)
    sheet = expected(lambda layout: layout.sheet)
    status = (
        F.when(sheet.isNull(), "unknown_report")
        .when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("sheet").isNull(), "missing_sheet")
        .when(F.col("n_cols") < expected(lambda layout: layout.width), "too_narrow")
        .when(
            F.col("n_rows") <= expected(lambda layout: max(layout.title_rows)),
            "too_short",
        )
        .when(
            F.col("n_rows") <= expected(lambda layout: max(layout.data_rows)),
            "cut_short",
        )
        .otherwise("ok")
    )
    sheets_df = decode_sheets(workbooks, F.array(sheet)).withColumn("status", status)
    height = 1 + max(
        row for layout in layouts for row in (*layout.title_rows, *layout.data_rows)
    )
    return fill_sheets(sheets_df, height, max(layout.width for layout in layouts))


def workbook_statuses(inspected_df: DataFrame) -> DataFrame:
    """Return one row per inspected workbook with its status, sheet dimensions and any error."""
    first_rows_df = inspected_df.filter(F.zeroifnull("row_idx") == 0)
    return first_rows_df.select("workbook", "status", "n_rows", "n_cols", "problem")


def refused_workbooks(inspected_df: DataFrame) -> DataFrame:
    """Return the statuses of the inspected workbooks that cannot be extracted."""
    return workbook_statuses(inspected_df).filter(
        ~F.col("status").isin(*_EXTRACTABLE_STATUSES)
    )


def long_reports(
    inspected_df: DataFrame, layouts: Sequence[Layout] = STANDARD_LAYOUTS
) -> DataFrame:
    """Reshape the extractable workbooks into numbered long-format rows."""
    extractable_df = inspected_df.filter(
        F.col("status").isin(*_EXTRACTABLE_STATUSES)
    ).drop("n_rows", "n_cols")
    return with_report_order(
        reshape(extractable_df, build_layout_table(inspected_df.sparkSession, layouts))
    )


def _sort_in_report_order(long_df: DataFrame) -> DataFrame:
    # A sheet's rows already share a partition, so each workbook's lines end up contiguous.
    return long_df.sortWithinPartitions(*SHEET_KEYS, "row_no")


def _write_workload(sorted_df: DataFrame, product: str, lake: Lake) -> None:
    lake.once(
        WORKLOAD, product, lambda: write_report(sorted_df, lake.path(WORKLOAD, product))
    )


def _require_every_product(inspected_df: DataFrame, layouts: Sequence[Layout]) -> None:
    extractable_df = inspected_df.filter(F.col("status").isin(*_EXTRACTABLE_STATUSES))
    found = extractable_df.agg(
        F.collect_set(by_file_name(layouts, lambda layout: layout.product))
    ).first()[0]
    if missing := sorted({layout.product for layout in layouts}.difference(found)):
        raise FileNotFoundError(
            f"No workbook of {' or '.join(missing)} can be extracted"
        )


def extract_workbooks(
    workbooks: DataFrame,
    lake: Lake,
    layouts: Sequence[Layout] = STANDARD_LAYOUTS,
    *,
    allow_missing: bool = False,
) -> DataFrame:
    """Overwrite each product's WORKLOAD text, decoding each file once, and return the rejected files.

    Unless ``allow_missing`` is set, a product with no extractable workbook raises
    ``FileNotFoundError`` before any text is overwritten.
    """
    inspected_df = inspect_workbooks(workbooks.select("workbook", "content"), layouts)

    def write_product(product: str) -> None:
        product_layouts = [layout for layout in layouts if layout.product == product]
        _write_workload(
            _sort_in_report_order(long_reports(inspected_df, product_layouts)),
            product,
            lake,
        )

    with persisted(inspected_df):
        rejected_df = quarantine_rejected(
            lake, REJECTED_WORKBOOKS, refused_workbooks(inspected_df)
        )
        if not allow_missing:
            _require_every_product(inspected_df, layouts)
        run_concurrently(
            lake.spark, write_product, {layout.product for layout in layouts}
        )
    return rejected_df


def extract_report(rows: DataFrame, layout: Layout, lake: Lake) -> DataFrame:
    """Overwrite one product's WORKLOAD text from decoded sheet rows and return the numbered rows."""
    sheet_df = rows.filter(F.col("sheet") == layout.sheet)
    bands_df = build_layout_table(lake.spark, [layout])
    rejected_df = quarantine_rejected(
        lake,
        f"{REJECTED_SHEETS}_{layout.product}",
        find_rejected_sheets(sheet_df, bands_df),
    )
    reports_df = materialize(
        collect_report_lines(reshape(sheet_df, bands_df, rejected_df)), "reports"
    )
    lines_df = reports_df.select(
        "workbook", F.posexplode("lines").alias("row_no", "line")
    )
    long_df = lines_df.select(
        "workbook", "row_no", *(f"line.{name}" for name in REPORT_COLUMNS)
    )
    _write_workload(long_df, layout.product, lake)
    return long_df


def extract_with_layouts(rows: DataFrame, bands_df: DataFrame, lake: Lake) -> DataFrame:
    """Reshape every sheet in the layout table to long format, keeping the source band and cell."""
    rejected_df = quarantine_rejected(
        lake, REJECTED_SHEETS, find_rejected_sheets(rows, bands_df)
    )
    lineage_columns = ["workbook", "band_id", "row_idx", "label_col", "tipoproducto"]
    return reshape(rows, bands_df, rejected_df).select(
        *lineage_columns, *REPORT_COLUMNS
    )
