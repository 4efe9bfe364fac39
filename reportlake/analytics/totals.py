"""Balance aggregations by type, region and institution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.analytics.league import with_region
from reportlake.functions.measures import ratio, total
from reportlake.operators.grouping import mode_per_group
from reportlake.schemas import DEPOSITS, LOANS


def aggregate_by_type(fact: DataFrame, landed: DataFrame) -> DataFrame:
    """Aggregate fact table balances by product, period and institution type.

    A name can have several types in the institution dimension, so joining to it would double-count
    rows. Each name is assigned its most frequent type in ``landed`` instead.
    """
    primary_types = mode_per_group(landed, ["banco"], "tipo_entidad")
    institution_totals = fact.groupBy("tipoproducto", "periodo", "banco").agg(
        F.count("*").alias("n_rows"), F.sum("monto").alias("monto")
    )
    return (
        institution_totals.join(primary_types, "banco", "left")
        .groupBy("tipoproducto", "periodo", "tipo_entidad")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_institutions"),
            total("monto").alias("total_monto"),
        )
    )


def aggregate_by_region_and_type(figures: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute totals per product and month: by region and type, by each alone, and overall.

    ``grain`` identifies the grouping set, which distinguishes an unknown region or type from the
    null in a subtotal row.
    """
    base_keys = ["tipoproducto", "period_month"]
    # Order must match Spark's grouping id, which sets a bit for each rolled-up column.
    grains = {
        "region_type": ["region_name", "tipo_entidad"],
        "region": ["region_name"],
        "type": ["tipo_entidad"],
        "all": [],
    }
    measures = {
        "total_monto": total("monto"),
        "n_institutions": F.count_distinct("banco"),
        "n_markets": F.count_distinct("market_id"),
    }
    return (
        with_region(figures, markets)
        .groupingSets(
            [base_keys + keys for keys in grains.values()],
            *base_keys,
            *grains["region_type"],
        )
        .agg(
            F.lit(list(grains))[F.grouping_id()].alias("grain"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select(*base_keys, "grain", *grains["region_type"], *measures)
    )


def compare_loans_to_deposits(figures: DataFrame) -> DataFrame:
    """Compare each institution's monthly loans and deposits. Unreported products are null."""
    loans, deposits = (
        F.sum(F.when(F.col("tipoproducto") == product, F.col("monto")))
        for product in (LOANS, DEPOSITS)
    )
    return figures.groupBy("banco", "period_month").agg(
        loans.alias("loans"),
        deposits.alias("deposits"),
        ratio(loans, deposits).alias("ratio"),
        (F.zeroifnull(loans) - F.zeroifnull(deposits)).alias("funding_gap"),
    )
