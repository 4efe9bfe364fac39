"""Sketch-based approximate statistics that need one scan and shuffle a few kilobytes per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.operators.star import typed_rows

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Bounds a quantile's rank error to 1/5,000 of the group's row count.
_QUANTILE_ACCURACY = 5_000


def estimate_institution_counts(landed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct names per product and period, per product, and overall."""
    group_keys = ["tipoproducto", "periodo"]
    # Hash the names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("banco"), _SKETCH_BITS)
    period_sketches = (
        landed.dropna(subset=["banco", "periodo"])
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_rows"), sketch.alias("names"))
    )
    grain = (
        F.when(F.grouping("tipoproducto") == 1, "all")
        .when(F.grouping("periodo") == 1, "product")
        .otherwise("product_period")
    )
    return (
        period_sketches.rollup(*group_keys)
        .agg(
            grain.alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias(
                "approx_institutions"
            ),
        )
        .select("grain", *group_keys, "n_rows", "approx_institutions")
    )


def estimate_balance_quantiles(landed: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of positive balances by product and type."""
    quantiles = F.percentile_approx(
        "monto", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        typed_rows(landed)
        .filter(F.col("monto") > 0)
        .groupBy("tipoproducto", "tipo_entidad")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("monto").alias("min_monto"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max("monto").alias("max_monto"),
        )
    )
