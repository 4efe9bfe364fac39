"""Build the star schema, one fact and two dimensions, from landed text rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reportlake.functions.measures import (
    PLACEHOLDER,
    PLACEHOLDER_REPLACEMENT,
    replace_marker,
    to_decimal,
)
from reportlake.operators.grouping import union_all
from reportlake.schemas import (
    FACT,
    FACT_COLUMNS,
    INSTITUTIONS,
    MEASURE_TYPES,
    MEASURES,
    PERIODS,
)


def stack_products(product_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-product DataFrames, tagging each row with its ``tipoproducto``."""
    return union_all(
        df.select(F.lit(product).alias("tipoproducto"), "*")
        for product, df in product_dfs.items()
    )


def replace_markers(
    df: DataFrame,
    placeholder: str = PLACEHOLDER,
    replacement: str = PLACEHOLDER_REPLACEMENT,
) -> DataFrame:
    """Replace the no-data placeholder in the three measure columns, which remain strings."""
    return df.withColumns(
        {
            name: replace_marker(F.col(name), placeholder, replacement)
            for name in MEASURES
        }
    )


def cast_measures(
    curated_df: DataFrame, types: Mapping[str, DecimalType] = MEASURE_TYPES
) -> DataFrame:
    """Cast the measures to decimal (null on failure) and rename ``cartera`` to ``monto``."""
    casts = {
        name: to_decimal(F.col(name), decimal_type)
        for name, decimal_type in types.items()
    }
    return curated_df.withColumns(casts).withColumnRenamed("cartera", "monto")


def typed_rows(landed_df: DataFrame) -> DataFrame:
    """Replace placeholders in landed rows and cast their measures."""
    return cast_measures(replace_markers(landed_df))


def ranking_fact(curated_df: DataFrame) -> DataFrame:
    """Build the typed, deduplicated fact from the unioned product rows.

    Deduplication runs after casting and ignores institution type, so rows that differ only in
    institution type or in digits lost to rounding count as duplicates.
    """
    return cast_measures(curated_df).select(*FACT_COLUMNS).distinct()


def institution_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct institution name and type pairs. The name alone is not a unique key."""
    return df.select("banco", "tipo_entidad").distinct()


def period_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct period labels as unparsed strings."""
    return df.select("periodo").distinct()


def build_star(curated_df: DataFrame) -> dict[str, DataFrame]:
    """Build the three star schema datasets, keyed by name, from the unioned curated rows."""
    return {
        INSTITUTIONS: institution_dimension(curated_df),
        PERIODS: period_dimension(curated_df),
        FACT: ranking_fact(curated_df),
    }
