"""Calendar attributes for the period dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.periods import is_serial_label, period_date
from reportlake.operators.grouping import attach
from reportlake.operators.star import period_dimension
from reportlake.storage.scratch import materialize


def _assign_period_numbers(dates: DataFrame) -> DataFrame:
    """Number dates globally: the row number within each year, offset by earlier years' counts."""
    year = F.year("period_date")
    per_year = dates.groupBy(year.alias("year")).count()
    year_counts = per_year.agg(F.collect_list(F.struct("year", "count"))).scalar()
    prior_years = F.filter("years", lambda entry: entry["year"] < year)
    offset = F.aggregate(
        prior_years["count"], F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    rank_in_year = F.row_number().over(Window.partitionBy(year).orderBy("period_date"))
    period_no = (offset + rank_in_year).cast("int").alias("period_no")
    return dates.withColumn("years", year_counts).select("period_date", period_no)


def build_label_calendar(df: DataFrame) -> DataFrame:
    """Return each period label with its calendar attributes and a chronological ``period_no``.

    Labels for the same date share a ``period_no``.
    """
    label = F.col("periodo")
    date_col = F.col("period_date")
    labels = period_dimension(df.filter(label.isNotNull()))
    labels = materialize(labels.withColumn("period_date", period_date(label)), "labels")
    numbered = _assign_period_numbers(labels.select(date_col).dropna().distinct())
    label_form = (
        F.when(date_col.isNull(), "undated")
        .when(is_serial_label(label), "serial")
        .otherwise("typed")
    )
    return attach(labels, numbered, ["period_date"], "left").select(
        label,
        label_form.alias("label_form"),
        date_col,
        F.trunc(date_col, "month").alias("period_month"),
        F.year(date_col).alias("period_year"),
        F.quarter(date_col).alias("period_quarter"),
        "period_no",
    )
