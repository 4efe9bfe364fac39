"""Data quality checks for decoded standard sheets."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reportlake.functions.cells import GRAND_TOTAL, INSTITUTION, TITLE, TOTAL, cell
from reportlake.functions.measures import replace_marker, to_decimal
from reportlake.layouts import (
    LABEL_COLS,
    NAME_COL,
    STANDARD_LAYOUTS,
    Layout,
    build_layout_table,
)
from reportlake.operators.grouping import attach
from reportlake.operators.ordered import look_back, with_number_bands
from reportlake.operators.outline import reshape_by_titles, with_roles
from reportlake.operators.reshape import SHEET_KEYS, find_rejected_sheets, reshape
from reportlake.operators.skew import apply_by_group_size
from reportlake.schemas import REPORT_COLUMNS
from reportlake.storage.scratch import materialize

# Totals would overflow the decimal type of a single balance.
_AMOUNT_TYPE = DecimalType(18, 2)


def _layout_value_for_sheet(get_value: Callable[[Layout], object]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("sheet") == layout.sheet, get_value(layout))
            for layout in STANDARD_LAYOUTS
        )
    )


def measure_layout_drift(rows: DataFrame) -> DataFrame:
    """Measure each sheet's drift from the layout that position-based extraction expects.

    ``missing_titles`` counts title positions without a title, ``foreign_rows`` the titles and
    totals that would be misread as institutions, and ``lost_rows`` the institutions skipped.
    """
    role, row_idx = F.col("role"), F.col("row_idx")
    expects_title = _layout_value_for_sheet(
        lambda layout: row_idx.isin(layout.title_rows)
    )
    expects_data = _layout_value_for_sheet(
        lambda layout: row_idx.isin(layout.data_rows)
    )
    n_titles = _layout_value_for_sheet(lambda layout: len(layout.sections))
    counts = {
        "missing_titles": n_titles - F.count_if(expects_title & (role == TITLE)),
        "foreign_rows": F.count_if(expects_data & role.isin(TITLE, TOTAL)),
        "lost_rows": F.count_if(~expects_data & (role == INSTITUTION)),
    }
    return (
        with_roles(rows)
        .groupBy(*SHEET_KEYS)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("drifted", F.greatest(*counts) > 0)
    )


def _check_totals(rows: DataFrame, long_sheets: bool) -> DataFrame:
    role = F.col("role")
    amounts_df = rows.filter(role.isin(INSTITUTION, TOTAL)).select(
        *SHEET_KEYS,
        "row_idx",
        role,
        (cell(NAME_COL) == GRAND_TOTAL).alias("is_grand"),
        *(
            to_decimal(replace_marker(cell(col)), _AMOUNT_TYPE).alias(f"amount_{col}")
            for col in LABEL_COLS
        ),
    )
    if long_sheets:
        amounts_df = materialize(with_number_bands(amounts_df, "row_idx"), "sheets")

    is_institution = role == INSTITUTION
    sum_exprs = {"n_covered": is_institution.cast("long")}
    for col in LABEL_COLS:
        amount = F.col(f"amount_{col}")
        sum_exprs[f"summed_{col}"] = F.when(is_institution, amount)
        sum_exprs[f"n_unreadable_{col}"] = (is_institution & amount.isNull()).cast(
            "long"
        )
    totals_df = look_back(amounts_df, SHEET_KEYS, ["row_idx"], sums=sum_exprs).filter(
        role == TOTAL
    )
    totals_df = look_back(
        totals_df, SHEET_KEYS, ["row_idx"], lasts={"before": F.struct(*sum_exprs)}
    )

    def get_section_sum(name: str) -> Column:
        return F.col(name) - F.zeroifnull(
            F.when(~F.col("is_grand"), F.col("before")[name])
        )

    period_structs = [
        F.struct(
            F.lit(col).alias("label_col"),
            F.col(f"amount_{col}").alias("stated"),
            get_section_sum(f"summed_{col}").cast("decimal(28,2)").alias("summed"),
            get_section_sum("n_covered").alias("n_covered"),
            get_section_sum(f"n_unreadable_{col}").alias("n_unreadable"),
        )
        for col in LABEL_COLS
    ]
    period_totals_df = totals_df.select(
        *SHEET_KEYS, "row_idx", F.inline(F.array(*period_structs))
    )
    return period_totals_df.withColumn("difference", F.col("stated") - F.col("summed"))


def section_totals(rows: DataFrame) -> DataFrame:
    """Reconcile each reported total, per period, with the institution balances it covers.

    The grand total covers all institutions above it. A subtotal covers those since the previous
    total, computed as the difference between the running sums at the two rows.
    """
    return apply_by_group_size(with_roles(rows), SHEET_KEYS, _check_totals)


def find_extraction_differences(rows: DataFrame) -> DataFrame:
    """Find and classify long-format rows that differ between extraction by position and title."""
    join_keys = [*SHEET_KEYS, "row_idx", "label_col"]
    values = F.struct(*(name for name in REPORT_COLUMNS if name != "tipo_entidad"))

    def prepare_join_side(long_df: DataFrame, method: str) -> DataFrame:
        institution_type = F.col("tipo_entidad").alias(f"tipo_by_{method}")
        return long_df.select(*join_keys, values.alias(method), institution_type)

    layouts_df = build_layout_table(rows.sparkSession, STANDARD_LAYOUTS)
    rejected_df = materialize(find_rejected_sheets(rows, layouts_df), "refused-sheets")
    joined_df = prepare_join_side(
        reshape(rows, layouts_df, rejected_df), "position"
    ).join(prepare_join_side(reshape_by_titles(rows), "titles"), join_keys, "full")
    mismatch = (
        F.when(F.col("position").isNull(), "titles_only")
        .when(F.col("titles").isNull(), "position_only")
        .when(
            ~F.col("tipo_by_position").eqNullSafe(F.col("tipo_by_titles")),
            "type_differs",
        )
    )
    mismatch_reason = F.when(F.col("reason").isNotNull(), "sheet_refused").otherwise(
        mismatch
    )
    return (
        attach(joined_df.filter(mismatch.isNotNull()), rejected_df, SHEET_KEYS, "left")
        .withColumns(
            {"disagreement": mismatch_reason, "given": F.coalesce("position", "titles")}
        )
        .select(
            *join_keys, "disagreement", "given.*", "tipo_by_position", "tipo_by_titles"
        )
    )
