"""Repair measure values that fail to cast because of the sender's number formatting."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.functions.measures import replace_marker, to_decimal
from reportlake.operators.star import cast_measures
from reportlake.schemas import MEASURE_TYPES, MEASURES, REPORT_COLUMNS
from reportlake.storage.lake import FUNCTIONAL, QUARANTINE, Lake
from reportlake.storage.scratch import materialize

REPAIRED = "repaired_measures"
UNREPAIRED = "unrepaired_measures"

_GROUPED_THOUSANDS = r"^[+-]?[0-9]{1,3}(?:,[0-9]{3})++\.[^,]*+\z"
_DECIMAL_COMMA = r"^([^.]*),([0-9]{1,2})\z"


def _repair_measure_text(name: str) -> Column:
    """Strip a measure's provisional marker or percent sign and normalize its separators."""
    suffix = r"(\(p\)|%)\z" if name == "participacion" else r"\(p\)\z"
    stripped = F.trim(F.regexp_replace(F.trim(replace_marker(F.col(name))), suffix, ""))
    ungrouped = F.when(
        stripped.rlike(_GROUPED_THOUSANDS), F.replace(stripped, F.lit(","))
    )
    return ungrouped.otherwise(F.regexp_replace(stripped, _DECIMAL_COMMA, "$1.$2"))


def _has_cast_loss(measure_exprs: dict[str, Column]) -> Column:
    cast_failures = (
        F.col(name).isNotNull() & to_decimal(expr, MEASURE_TYPES[name]).isNull()
        for name, expr in measure_exprs.items()
    )
    return reduce(or_, cast_failures)


def repair_measures(landed_df: DataFrame, lake: Lake) -> DataFrame:
    """Repair and cast the distinct rows in which a non-null measure would be cast to null.

    Repaired rows are written to FUNCTIONAL with typed measures, and the rest to QUARANTINE with
    their original text. Both sets are returned with typed measures and a ``repaired`` flag.
    """
    raw_exprs = {name: replace_marker(F.col(name)) for name in MEASURES}
    repair_exprs = {name: _repair_measure_text(name) for name in MEASURES}
    invalid_df = (
        landed_df.select("tipoproducto", "report_id", "row_no", *REPORT_COLUMNS)
        .filter(_has_cast_loss(raw_exprs))
        .distinct()
        .withColumn("repaired", ~_has_cast_loss(repair_exprs))
    )
    invalid_df = materialize(invalid_df, "damaged")
    typed_df = cast_measures(invalid_df.withColumns(repair_exprs))
    lake.write(
        QUARANTINE, UNREPAIRED, invalid_df.filter(~F.col("repaired")).drop("repaired")
    )
    repaired_df = lake.write(FUNCTIONAL, REPAIRED, typed_df.filter("repaired"))
    return repaired_df.unionByName(typed_df.filter(~F.col("repaired")))
