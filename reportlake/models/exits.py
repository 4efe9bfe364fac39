"""Predict the risk that an institution exits a market, using logistic regression on past exits."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.functions.measures import ratio
from reportlake.operators.figures import (
    MARKET_KEYS,
    MARKET_MONTH_KEYS,
    SERIES_KEYS,
    filter_active,
    months_before_latest,
    value_at_month_offset,
    month_window,
)
from reportlake.operators.grouping import attach
from reportlake.storage.scratch import materialize

_FEATURES = ["log_balance", "log_share", "log_markets", "momentum", "attendance"]
_LOOKBACK_MONTHS = 6
# Clip the monthly log change to this magnitude, since larger changes add no signal.
_MOMENTUM_LIMIT = 0.05


def _build_observations(balances_df: DataFrame, months: int) -> DataFrame:
    """Build backward-looking features and the ``exited`` label for every active figure.

    ``exited`` is null if the market did not report in the outcome month, as exits are unobservable.
    """
    monto = F.col("monto")
    market_window, series_window = (
        month_window(keys).rangeBetween(-_LOOKBACK_MONTHS, 0)
        for keys in (MARKET_KEYS, SERIES_KEYS)
    )
    markets_df = (
        balances_df.groupBy(*MARKET_MONTH_KEYS)
        .agg(F.sum(F.when(monto > 0, monto)).alias("market_monto"))
        .withColumn("months_reported", F.count("*").over(market_window))
        .withColumn(
            "reported_later", value_at_month_offset(F.lit(True), months, MARKET_KEYS)
        )
    )
    institution_keys = ["banco", "period_month", "tipoproducto"]
    coverage_df = (
        filter_active(balances_df)
        .groupBy(*institution_keys)
        .agg(F.log(F.count("*")).alias("log_markets"))
    )
    series_df = filter_active(balances_df).withColumns(
        {
            "months_active": F.count("*").over(series_window),
            "change": F.log(ratio(monto, F.first(monto).over(series_window))),
            "gone_later": value_at_month_offset(monto, months, SERIES_KEYS).isNull(),
        }
    )
    growth_rate = F.col("change") / F.col("months_active")
    momentum = F.greatest(
        F.least(growth_rate, F.lit(_MOMENTUM_LIMIT)), F.lit(-_MOMENTUM_LIMIT)
    )
    return attach(
        attach(series_df, markets_df, MARKET_MONTH_KEYS), coverage_df, institution_keys
    ).select(
        *SERIES_KEYS,
        "period_month",
        F.when(F.col("reported_later"), F.col("gone_later")).alias("exited"),
        F.log(monto).alias("log_balance"),
        F.log(ratio(monto, F.col("market_monto"))).alias("log_share"),
        "log_markets",
        momentum.alias("momentum"),
        (F.col("months_active") / F.col("months_reported")).alias("attendance"),
    )


def predict_exit_risk(figures_df: DataFrame, months: int = 6) -> DataFrame:
    """Return exit risk and actual outcome for the series active ``months`` before the latest month.

    The model is trained only on observations whose outcome was known by then. If the training set
    is empty or has a single class, every series gets the Laplace-smoothed training exit rate.
    """
    balances_df = materialize(
        figures_df.select(*SERIES_KEYS, "period_month", "monto"), "balances"
    )
    origin = F.lit(months_before_latest(balances_df, months)).cast("date")
    observations_df = materialize(_build_observations(balances_df, months), "exits")
    month = F.col("period_month")
    exited = F.col("exited")
    train_df = observations_df.filter(
        (month <= F.add_months(origin, -months)) & exited.isNotNull()
    )
    test_df = observations_df.filter(month == origin)

    n_samples, n_exits = train_df.agg(F.count("*"), F.count_if(exited)).first()
    risk = F.lit((n_exits + 1) / (n_samples + 2))
    if 0 < n_exits < n_samples:
        stages = [
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-4),
        ]
        model = Pipeline(stages=stages).fit(
            train_df.withColumn("label", exited.cast("double"))
        )
        test_df = model.transform(test_df)
        risk = vector_to_array(F.col("probability"))[1]
    return test_df.select(
        "tipoproducto", "market_id", "banco", exited, risk.alias("risk")
    )
