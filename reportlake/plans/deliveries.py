"""Validate deliveries and load only those that contain both reports.

A delivery is a folder of text files. If one of its two files is missing or misnamed, loading the
other would silently publish partial data for a market, so the entire delivery is rejected.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.operators.grouping import attach
from reportlake.operators.star import stack_products, typed_rows
from reportlake.plans.extraction import quarantine_rejected
from reportlake.plans.runs import load_warehouse
from reportlake.plans.zones import restore_workload
from reportlake.schemas import DEPOSITS, FACT_COLUMNS, LOANS, PRODUCTS
from reportlake.sources.delimited import LINE_END, parse_lines
from reportlake.storage.lake import Lake
from reportlake.storage.scratch import materialize
from reportlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

REJECTED_DELIVERIES = "refused_deliveries"

_REQUIRED_FILES = {"has_loans": f"{LOANS}.csv", "has_deposits": f"{DEPOSITS}.csv"}


def _with_delivery(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "delivery", F.regexp_extract("file_path", "(?s)^(.*)/", 1)
    )


def _file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def check_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``delivery`` with ``has_loans``, ``has_deposits`` and ``complete`` flags."""
    file_flags = (
        F.bool_or(_file_name() == file).alias(flag)
        for flag, file in _REQUIRED_FILES.items()
    )
    paths_df = lines_df.select("file_path").distinct()
    checks_df = _with_delivery(paths_df).groupBy("delivery").agg(*file_flags)
    return checks_df.withColumn("complete", F.col("has_loans") & F.col("has_deposits"))


def filter_lines_by_delivery(
    lines_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return the lines that belong to the given deliveries, with a ``delivery`` column added."""
    return attach(_with_delivery(lines_df), deliveries_df, ["delivery"], "left_semi")


def _filter_loadable_lines(lines_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    return filter_lines_by_delivery(
        lines_df.filter(_file_name().isin(*_REQUIRED_FILES.values())),
        checks_df.filter("complete"),
    )


def load_complete(lines_df: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite all zones and tables from the complete deliveries and return the per-delivery checks.

    Incomplete deliveries are listed in QUARANTINE with their missing files. If no delivery is
    complete, only that list is written.
    """
    checks_df = materialize(check_deliveries(lines_df), "deliveries")
    missing_files = F.array_compact(
        F.array(*(F.when(~F.col(flag), file) for flag, file in _REQUIRED_FILES.items()))
    )
    rejected_df = checks_df.filter(~F.col("complete")).select(
        "delivery", missing_files.alias("lacks")
    )
    quarantine_rejected(lake, REJECTED_DELIVERIES, rejected_df)
    if checks_df.filter("complete").isEmpty():
        logger.error("Nothing was loaded, because no delivery holds both reports")
    else:
        restore_workload(_filter_loadable_lines(lines_df, checks_df), lake)
        # The files are known to exist, but all of a product's files may be header-only.
        load_warehouse(lake, warehouse, line_end=LINE_END, allow_missing=True)
    return checks_df


def count_rows_per_delivery(
    lines_df: DataFrame, checks_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Count the landed and published rows that each checked delivery contributes."""
    loaded_df = _filter_loadable_lines(lines_df, checks_df)
    landed_df = stack_products(
        {name: parse_lines(loaded_df, name, "delivery") for name in PRODUCTS}
    )
    candidates_df = typed_rows(landed_df).groupBy("delivery", *FACT_COLUMNS).count()
    counts_df = (
        attach(
            candidates_df,
            published_df.withColumn("published", F.lit(True)),
            FACT_COLUMNS,
            "left",
        )
        .groupBy("delivery")
        .agg(
            F.sum("count").alias("landed_rows"),
            F.count("published").alias("published_rows"),
        )
    )
    return checks_df.drop("complete").join(counts_df, "delivery", "left").fillna(0)
