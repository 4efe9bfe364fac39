"""Checks on how casting and deduplication affect the landed measures."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reportlake.functions.measures import (
    PLACEHOLDER,
    is_number,
    replace_marker,
    to_decimal,
    total,
)
from reportlake.operators.required import any_null, complete_rows
from reportlake.operators.star import ranking_fact, replace_markers, typed_rows
from reportlake.schemas import FACT_COLUMNS, MEASURE_TYPES
from reportlake.storage.scratch import materialize

_VALUE_KINDS = ("null", "marker", "mixed", "number", "overflow", "unreadable")
_COMMON_MEASURE_TYPE = DecimalType(12, 4)


def _unpivot_measures(
    landed_df: DataFrame, preprocess: Callable[[Column], Column], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per measure, with ``raw_value`` and ``value`` cast after ``preprocess``."""
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.col(name).alias("raw_value"),
            to_decimal(preprocess(F.col(name)), decimal_type)
            .cast(_COMMON_MEASURE_TYPE)
            .alias("value"),
        )
        for name, decimal_type in MEASURE_TYPES.items()
    ]
    return landed_df.select(
        "tipoproducto", *id_columns, F.inline(F.array(*measure_structs))
    )


def measure_profile(landed_df: DataFrame) -> DataFrame:
    """Return value counts by kind and the numeric range for each product and measure."""
    raw_value = F.col("raw_value")
    kind = (
        F.when(F.col("value").isNotNull(), "number")
        .when(raw_value.isNull(), "null")
        .when(raw_value == PLACEHOLDER, "marker")
        .when(raw_value.contains(PLACEHOLDER), "mixed")
        .when(is_number(raw_value), "overflow")
        .otherwise("unreadable")
    )
    return (
        _unpivot_measures(landed_df, lambda column: column)
        .withColumn("kind", kind)
        .groupBy("tipoproducto", "measure_name")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in _VALUE_KINDS
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def find_cast_losses(landed_df: DataFrame) -> DataFrame:
    """Return measures that cast to null or are altered by a placeholder marker next to a digit."""
    raw_value = F.col("raw_value")
    null_reason = F.when(is_number(replace_marker(raw_value)), "overflow").otherwise(
        "unreadable"
    )
    reason = F.when(F.col("value").isNull(), null_reason).when(
        raw_value.contains(PLACEHOLDER) & raw_value.rlike("[0-9]"), "marker_joined"
    )
    return (
        _unpivot_measures(landed_df, replace_marker, "report_id", "row_no")
        .withColumn("reason", reason)
        .filter(raw_value.isNotNull() & F.col("reason").isNotNull())
        .drop("value")
        .distinct()
    )


def zone_counts(landed_df: DataFrame) -> DataFrame:
    """Return landed, deduplicated and null-free row counts and amounts per product and period."""
    fact_df = (
        typed_rows(landed_df).groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
    )
    is_publishable = ~any_null(FACT_COLUMNS)
    return fact_df.groupBy("tipoproducto", "periodo").agg(
        F.sum("copies").alias("landed_rows"),
        F.count("*").alias("fact_rows"),
        F.count_if(is_publishable).alias("publishable_rows"),
        total(F.col("monto") * F.col("copies")).alias("landed_monto"),
        total(F.col("monto")).alias("fact_monto"),
        total(F.when(is_publishable, F.col("monto"))).alias("publishable_monto"),
    )


def find_orphaned_fact_rows(landed_df: DataFrame) -> DataFrame:
    """Return publishable fact rows with no dimension row because the institution has no type."""
    institutions_df = landed_df.groupBy("banco").agg(
        F.count("tipo_entidad").alias("n_typed")
    )
    missing_type_df = materialize(
        institutions_df.filter(F.col("n_typed") == 0).select("banco"), "untyped-names"
    )
    return complete_rows(
        ranking_fact(
            replace_markers(landed_df.join(missing_type_df, "banco", "left_semi"))
        )
    )
