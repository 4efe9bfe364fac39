"""Split a backlog of landed rows into batches. Each row belongs to exactly one batch."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival_year(landed: DataFrame) -> dict[int, DataFrame]:
    """Return one batch per calendar year of ``received_at``, earliest first."""
    received_at = F.col("received_at")
    years = sorted(
        row[0] for row in landed.select(F.year(received_at)).distinct().collect()
    )

    def filter_to_year(year: int) -> DataFrame:
        # Unlike a filter on year(), a timestamp range is pushed down to the Parquet scan.
        year_start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
        start, end = (
            day.cast("timestamp_ntz")
            for day in (year_start, F.add_months(year_start, 12))
        )
        return landed.filter((received_at >= start) & (received_at < end))

    return {year: filter_to_year(year) for year in years}


def _split_by_ranges(
    landed: DataFrame, column_name: str, n_batches: int
) -> list[DataFrame]:
    column = F.col(column_name)
    column_type = landed.schema[column_name].dataType
    quantiles = F.percentile_approx(
        column, [i / n_batches for i in range(1, n_batches + 1)]
    )
    # Collect the bounds as strings to avoid time zone conversion.
    bounds = (landed.agg(quantiles.cast("array<string>")).first()[0] or [])[:-1]
    predicates = [
        F.lit(False),
        *(column <= F.lit(bound).cast(column_type) for bound in bounds),
        F.lit(True),
    ]
    return [landed.filter(upper & ~lower) for lower, upper in pairwise(predicates)]


def split_by_arrival(landed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into roughly equal batches in arrival order, so each touches few months."""
    return _split_by_ranges(landed, "received_at", n_batches)


def split_by_report(landed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into roughly equal batches of complete reports by ``report_id`` range."""
    return _split_by_ranges(landed, "report_id", n_batches)
