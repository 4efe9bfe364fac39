"""Detect institution renames using logistic regression trained on earlier notices.

A renamed institution reappears shortly afterwards in the same markets with similar balances. The
candidates for a discontinued name are therefore all new names whose balance is close to its last
balance in one of its markets, with no cap on their number, plus the nearest new name above and
below, regardless of distance. Each pair is then compared across all series its two names share.
"""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.functions.names import type_key
from reportlake.functions.periods import month_number
from reportlake.operators.figures import (
    FIGURE_KEYS,
    MARKET_KEYS,
    MARKET_MONTH_KEYS,
    SERIES_KEYS,
    filter_active,
)
from reportlake.operators.grouping import attach, first_per_group, with_group_aggregates
from reportlake.operators.ordered import look_back, with_range_bands
from reportlake.operators.skew import (
    apply_by_group_size,
    safe_window_size,
    shuffle_partitions,
)
from reportlake.storage.scratch import materialize

_FEATURES = ["distance", "pause", "same_type", "overlap", "old_life", "new_life"]
# A missing report can leave a name out of the data for a quarter.
_MAX_GAP_MONTHS = 3
# Log balances further apart than this are treated as equally dissimilar.
_DISTANCE_LIMIT = 0.5
# Lifespan cap: a misspelling only lasts for one report's months, so longer lifespans add no signal.
_SETTLED_MONTHS = 6
# Approximate number of rows per join side in each salted tile of a skewed band.
_TILE_ROWS = 500


def _match_by_balance_range(events: DataFrame) -> DataFrame:
    """Pair each discontinued name with every new name whose balance is within the distance limit.

    The band width equals the limit, so an end event is matched against its own band and the two
    adjacent ones. Each side of a band is salted according to its row count and replicated across
    all salts of the other side.
    """
    band = F.floor(F.col("size") / _DISTANCE_LIMIT)
    is_start = F.col("begins")
    banco = F.col("banco")
    bands = F.when(is_start, F.array(band)).otherwise(F.sequence(band - 1, band + 1))
    rows = events.select(*FIGURE_KEYS, "size", "begins", F.explode(bands).alias("band"))
    rows_per_salt = min(_TILE_ROWS, safe_window_size(rows))
    side_filters = {"old": ~is_start, "new": is_start}
    salt_counts = {
        f"{side}_salts": F.ceil(F.count_if(condition) / rows_per_salt)
        for side, condition in side_filters.items()
    }
    rows = with_group_aggregates(rows, [*MARKET_MONTH_KEYS, "band"], salt_counts)
    rows = rows.filter("old_salts > 0 AND new_salts > 0")
    join_keys = [*MARKET_MONTH_KEYS, "band", "old_salt", "new_salt"]

    def salt_join_side(side: str, other_side: str) -> DataFrame:
        return (
            rows.filter(side_filters[side])
            .withColumn(
                f"{side}_salt", F.pmod(F.xxhash64(banco), F.col(f"{side}_salts"))
            )
            .withColumn(
                f"{other_side}_salt",
                F.explode(F.expr(f"sequence(0, {other_side}_salts - 1)")),
            )
            .select(
                *join_keys,
                banco.alias(f"{side}_name"),
                F.col("size").alias(f"{side}_size"),
            )
            .repartition(shuffle_partitions(rows), *join_keys)
        )

    is_within_limit = F.abs(F.col("old_size") - F.col("new_size")) <= _DISTANCE_LIMIT
    pairs = salt_join_side("old", "new").join(salt_join_side("new", "old"), join_keys)
    return pairs.filter(is_within_limit).select("old_name", "new_name")


def _match_by_nearest_balance(rows: DataFrame, large: bool) -> DataFrame:
    """Pair each discontinued name with the nearest new names below and above its balance."""
    order_by = ["size", "begins", "banco"]
    rows = with_range_bands(rows, MARKET_MONTH_KEYS, order_by) if large else rows
    candidate_name = F.when(F.col("begins"), F.col("banco"))
    for name, descending in (("below", False), ("above", True)):
        rows = look_back(
            rows,
            MARKET_MONTH_KEYS,
            order_by,
            lasts={name: candidate_name},
            descending=descending,
        )
    new_name = F.explode(F.array_compact(F.array("below", "above"))).alias("new_name")
    return rows.filter(~F.col("begins")).select(
        F.col("banco").alias("old_name"), new_name
    )


def _life(lifespans: DataFrame, side: str, latest: Column) -> DataFrame:
    """Return lifespan features for one side. Names still active in the latest month get the cap."""
    span = month_number("last_month") - month_number("first_month")
    months = F.when(F.col("last_month") < latest, span)
    return lifespans.select(
        F.col("banco").alias(f"{side}_name"),
        F.least(months, F.lit(_SETTLED_MONTHS)).alias(f"{side}_life"),
        F.col("n_series").alias(f"{side}_series"),
        month_number("last_month" if side == "old" else "first_month").alias(
            f"{side}_month"
        ),
    )


def _compare_series(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each pair's ``shared_series``, and its mean ``distance`` and ``same_type``.

    The means cover series that contain both the old name's last month and the new name's first.
    """
    month = F.col("period_month")
    figure = F.struct("size", "type")
    endpoints = [
        F.max(F.when(month == F.col(f"{endpoint}_month"), figure)).alias(endpoint)
        for endpoint in ("first", "last")
    ]
    series = materialize(
        rows.groupBy(*SERIES_KEYS).agg(F.struct(*endpoints).alias("ends")), "series"
    )
    # Join the name with fewer series first, to avoid fanning out over a nationwide bank's markets.
    old_is_narrow = F.col("old_series") <= F.col("new_series")

    def choose_column(if_narrow: str, if_wide: str) -> Column:
        return F.when(old_is_narrow, F.col(if_narrow)).otherwise(F.col(if_wide))

    name_cols = {
        "narrow": choose_column("old_name", "new_name"),
        "wide": choose_column("new_name", "old_name"),
    }
    joined_df = pairs.withColumns(name_cols)
    for name, keys in (("narrow", ()), ("wide", MARKET_KEYS)):
        lookup_df = series.withColumnsRenamed({"banco": name, "ends": f"{name}_ends"})
        joined_df = attach(joined_df, lookup_df, [name, *keys])
    old_figure = choose_column("narrow_ends.last", "wide_ends.last")
    new_figure = choose_column("wide_ends.first", "narrow_ends.first")
    has_both = old_figure.isNotNull() & new_figure.isNotNull()
    distance = F.least(
        F.abs(old_figure["size"] - new_figure["size"]), F.lit(_DISTANCE_LIMIT)
    )
    return joined_df.groupBy(*pairs.columns).agg(
        F.count("*").alias("shared_series"),
        F.avg(F.when(has_both, distance)).alias("distance"),
        F.avg(
            F.when(
                has_both,
                old_figure["type"].eqNullSafe(new_figure["type"]).cast("double"),
            )
        ).alias("same_type"),
    )


def _build_candidate_pairs(
    balances: DataFrame, lifespans: DataFrame, latest: Column
) -> DataFrame:
    """Build candidate (``old_name``, ``new_name``) pairs with their model features."""
    month = F.col("period_month")
    gap_months = F.col("pause")
    rows = attach(balances, lifespans, ["banco"])
    start_events = rows.filter(month == F.col("first_month")).withColumn(
        "pause", F.lit(0)
    )
    end_events = (
        rows.filter((month == F.col("last_month")) & (month < latest))
        .withColumn("pause", F.explode(F.lit(list(range(1, _MAX_GAP_MONTHS + 1)))))
        .withColumn("period_month", F.add_months(month, gap_months))
    )
    events = materialize(
        start_events.unionByName(end_events).withColumn("begins", gap_months == 0),
        "events",
    )
    pairs = (
        _match_by_balance_range(events)
        .unionByName(
            apply_by_group_size(events, MARKET_MONTH_KEYS, _match_by_nearest_balance)
        )
        .distinct()
    )
    for side in ("old", "new"):
        pairs = attach(pairs, _life(lifespans, side, latest), [f"{side}_name"])
    pairs = _compare_series(pairs, rows)
    overlap = F.col("shared_series") / F.greatest("old_series", "new_series")
    return pairs.withColumns(
        {"overlap": overlap, "pause": F.col("new_month") - F.col("old_month")}
    )


def _fit_model(training_df: DataFrame, weight: Column) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4, weightCol="weight"),
    ]
    return Pipeline(stages=stages).fit(
        materialize(training_df.withColumn("weight", weight), "cases")
    )


def _select_most_likely_pairs(
    pairs: DataFrame, model: PipelineModel, keys: list[str]
) -> DataFrame:
    """Return the pair with the highest predicted probability (``chance``) in each group."""
    probability = vector_to_array(F.col("probability"))[1].alias("chance")
    scored_df = model.transform(pairs).select(*pairs.columns, probability)
    return first_per_group(scored_df, keys, [F.desc("chance"), "new_name"])


def _proposals(pairs: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the most likely new name for each old name, if its probability exceeds 0.5.

    The training set is the candidate pairs of names that have a notice. Nothing is proposed unless
    it contains both positive and negative examples.

    In a large market, negatives far outnumber true renames, so two models handle the class
    imbalance. The first ranks all candidates, with each name's negatives weighted to sum to 1. The
    second is trained on the renames and each name's hardest negative, and gives the probability of
    the top-ranked candidate.
    """
    renames = notices.filter(F.col("kind") == "rename").select("banco", "sucesor")
    renames = renames.toDF("old_name", "new_name").distinct()
    training_df = (
        pairs.join(notices, F.col("old_name") == F.col("banco"), "left_semi")
        .join(renames.withColumn("label", F.lit(1.0)), renames.columns, "left")
        .fillna({"label": 0.0})
    )
    training_df = materialize(training_df, "known-renames")
    n_examples, n_renames = training_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    output_cols = F.col("old_name").alias("banco"), F.col("new_name").alias(
        "proposed_name"
    )
    if not 0 < n_renames < n_examples:
        return pairs.select(*output_cols).limit(0)
    group_keys = ["old_name", "label"]
    ranking_model = _fit_model(
        with_group_aggregates(training_df, group_keys, {"n": F.count("*")}),
        1 / F.col("n"),
    )
    decision_model = _fit_model(
        _select_most_likely_pairs(training_df, ranking_model, group_keys), F.lit(1.0)
    )
    top_pairs = _select_most_likely_pairs(pairs, ranking_model, ["old_name"]).drop(
        "chance"
    )
    return (
        _select_most_likely_pairs(top_pairs, decision_model, ["old_name"])
        .filter("chance > 0.5")
        .select(*output_cols)
    )


def propose_renames(
    figures: DataFrame, notices: DataFrame, since: datetime.date
) -> DataFrame:
    """Return ``last_month`` and ``proposed_name`` for each name last seen before the latest month.

    Only notices effective before ``since`` are used for training. Each name's latest notice on or
    after that date is included for comparison, as ``notice_kind`` and ``notice_name``.
    """
    log_balance = F.log("monto").alias("size")
    institution_type = type_key(F.col("tipo_entidad")).alias("type")
    balances = materialize(
        filter_active(figures).select(*FIGURE_KEYS, log_balance, institution_type),
        "balances",
    )
    lifespans = balances.groupBy("banco").agg(
        F.min("period_month").alias("first_month"),
        F.max("period_month").alias("last_month"),
        F.count_distinct("market_id", "tipoproducto").alias("n_series"),
    )
    lifespans = materialize(lifespans, "lives")
    latest = F.lit(lifespans.agg(F.max("last_month").cast("string")).first()[0]).cast(
        "date"
    )
    pairs = materialize(
        _build_candidate_pairs(balances, lifespans, latest), "candidates"
    )

    is_holdout = F.col("effective_on") >= since
    latest_notices = first_per_group(
        notices.filter(is_holdout),
        ["banco"],
        [F.desc("effective_on"), F.desc("change_id")],
    ).select(
        "banco",
        F.col("kind").alias("notice_kind"),
        F.col("sucesor").alias("notice_name"),
    )
    return (
        lifespans.filter(F.col("last_month") < latest)
        .select("banco", "last_month")
        .join(_proposals(pairs, notices.filter(~is_holdout)), "banco", "left")
        .join(latest_notices, "banco", "left")
    )
