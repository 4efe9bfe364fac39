"""Entry points that train and apply the models on a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from reportlake.models import exits, forecast, institutions, layouts, renames
from reportlake.operators.figures import get_latest_figures
from reportlake.schemas import LOANS
from reportlake.sources.tables import read_landed, read_table

NEW_INSTITUTIONS_SINCE = datetime.datetime(2024, 1, 1)
NOTICES_SINCE = datetime.date(2024, 1, 1)


def forecast_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the last quarter's balances from earlier months and return them with the actuals."""
    return forecast.backtest(get_latest_figures(read_landed(spark, tables)))


def predict_market_exit(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each lender's risk of having exited a market by now, as of six months ago."""
    loans = read_landed(spark, tables, [LOANS])
    return exits.predict_exit_risk(get_latest_figures(loans)).drop("tipoproducto")


def classify_institution_type(
    spark: SparkSession, tables: str, since: datetime.datetime = NEW_INSTITUTIONS_SINCE
) -> DataFrame:
    """Predict the institution type of each name first seen on or after ``since``."""
    return institutions.classify_new_institutions(read_landed(spark, tables), since)


def cluster_peer_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster institutions into six peer groups by size and reach, regardless of official type."""
    return institutions.peer_groups(get_latest_figures(read_landed(spark, tables)))


def detect_renames(
    spark: SparkSession, tables: str, since: datetime.date = NOTICES_SINCE
) -> DataFrame:
    """Predict each discontinued name's successor, alongside any notice from ``since`` onwards."""
    notices = read_table(spark, tables, "institution_changes")
    return renames.propose_renames(
        get_latest_figures(read_landed(spark, tables)), notices, since
    )


def learn_sheet_layouts(spark: SparkSession, tables: str) -> DataFrame:
    """Propose a layout for every report sheet missing from the layouts table."""
    rows = read_table(spark, tables, "sheet_rows")
    return layouts.propose_layouts(rows, read_table(spark, tables, "report_layouts"))
