"""Row-level lineage from the published fact back to its source workbooks and cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.execution import persisted
from reportlake.operators.grouping import with_group_aggregates
from reportlake.operators.required import any_null
from reportlake.operators.star import typed_rows
from reportlake.plans import extraction
from reportlake.schemas import FACT_COLUMNS
from reportlake.storage.lake import FUNCTIONAL, Lake
from reportlake.storage.scratch import materialize

LINEAGE = "fact_lineage"

_ORIGIN_COLUMNS = ("received_at", "workbook", "row_idx", "label_col")


def _balance_cell_address() -> Column:
    return F.concat(
        F.chr(F.col("label_col") + ord("A")), (F.col("row_idx") + 1).cast("string")
    )


def fact_lineage(long_df: DataFrame) -> DataFrame:
    """Convert each long-format row to a fact row with its ``balance_cell`` and ``outcome``.

    Rows with a null fact column are ``rejected``. Among duplicates, the earliest received is
    ``published`` and the rest are ``merged``.
    """
    # Match the WORKLOAD round trip, which converts empty strings to null.
    typed_df = typed_rows(long_df.replace("", None, ["banco", "periodo"]))
    extracted_df = materialize(
        typed_df.select(*_ORIGIN_COLUMNS, *FACT_COLUMNS), "extracted"
    )
    origin = F.struct(*_ORIGIN_COLUMNS)
    outcome = (
        F.when(any_null(FACT_COLUMNS), "rejected")
        .when(origin == F.col("first"), "published")
        .otherwise("merged")
    )
    return with_group_aggregates(
        extracted_df, FACT_COLUMNS, {"first": F.min(origin)}
    ).select(
        "workbook",
        _balance_cell_address().alias("balance_cell"),
        "received_at",
        *FACT_COLUMNS,
        outcome.alias("outcome"),
    )


def write_fact_lineage(workbooks_df: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the lineage dataset for the delivered workbooks and quarantine the rejected ones."""
    with persisted(extraction.inspect_workbooks(workbooks_df)) as inspected_df:
        rejected_df = extraction.refused_workbooks(inspected_df)
        extraction.quarantine_rejected(lake, extraction.REJECTED_WORKBOOKS, rejected_df)
        return lake.write(
            FUNCTIONAL, LINEAGE, fact_lineage(extraction.long_reports(inspected_df))
        )
