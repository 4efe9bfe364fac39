"""Institution-level models: type classification, and peer groups by size and market coverage."""

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.execution import run_concurrently
from reportlake.functions.names import tokenize_name, type_key
from reportlake.functions.periods import local_time
from reportlake.operators.figures import filter_active
from reportlake.operators.grouping import attach, mode_per_group
from reportlake.operators.star import typed_rows
from reportlake.schemas import DEPOSITS, LOANS
from reportlake.sources.tables import literal_table
from reportlake.storage.scratch import materialize

_SIZE_FEATURES = ["log_loans", "log_deposits", "log_markets"]

# Words are hashed to slots, each with a weight per type. The optimiser keeps about thirty copies of
# all weights in one process, so excess words are target-encoded (see ``_target_encode_words``).
_SLOTS_PER_WORD = 4
_FEWEST_SLOTS = 2**12
_MOST_WEIGHTS = 2**19


def _size_feature_aggregates() -> list[Column]:
    """Return aggregate expressions for an institution's log mean balances and log market count."""

    def log_mean(product: str) -> Column:
        monto = F.when(
            (F.col("tipoproducto") == product) & (F.col("monto") > 0), F.col("monto")
        )
        return F.log1p(F.zeroifnull(F.avg(monto.cast("double"))))

    exprs = [log_mean(LOANS), log_mean(DEPOSITS), F.log(F.count_distinct("market_id"))]
    return [expr.alias(name) for name, expr in zip(_SIZE_FEATURES, exprs)]


def _build_profiles(landed_df: DataFrame) -> DataFrame:
    typed_df = typed_rows(landed_df).filter(F.col("banco").isNotNull())
    labelled_df = typed_df.withColumn("actual_type", type_key(F.col("tipo_entidad")))
    words = tokenize_name(F.col("banco"))
    # Tag the first word: words like "banco" or "caja" are most predictive at the start of a name.
    first_word = F.transform(
        F.slice(words, 1, 1), lambda word: F.concat(F.lit("^"), word)
    )
    return (
        typed_df.groupBy("banco")
        .agg(F.min("received_at").alias("first_seen"), *_size_feature_aggregates())
        .join(mode_per_group(labelled_df, ["banco"], "actual_type"), "banco", "left")
        .withColumn("words", F.concat(first_word, words))
    )


def _target_encode_words(
    profiles_df: DataFrame, is_train: Column, types: list[str], n_top_words: int
) -> DataFrame:
    """Keep the ``n_top_words`` most frequent ``words`` and target-encode the rest as ``votes``.

    For each type, a word contributes that type's smoothed share of the other training names that
    contain it. This leave-one-out encoding avoids target leakage, so it is equally informative for
    training and new names. It also biases an even split against the name's own type, so a word
    with mixed labels is ignored unless the top type leads by more than one.
    """
    label = F.when(is_train, F.col("actual_type"))
    word = F.explode(F.array_distinct("words"))
    words_df = profiles_df.select("banco", label.alias("own"), word.alias("word"))
    one_hot = [F.col("own").eqNullSafe(name).cast("int") for name in types]
    aggs = F.count("*").alias("names"), F.array(*map(F.sum, one_hot)).alias("by_type")
    counts_df = materialize(
        words_df.dropna(subset="own").groupBy("word").agg(*aggs), "word-types"
    )
    top_words_df = counts_df.orderBy(F.desc("names"), "word").limit(n_top_words)
    top_word_lookup_df = top_words_df.select("word", F.col("word").alias("common"))

    n_other_names = F.col("names") - F.col("own").isNotNull().cast("int")
    other_counts = [
        F.col("by_type")[i] - indicator for i, indicator in enumerate(one_hot)
    ]
    ranked = F.sort_array(F.array(*other_counts), asc=False)
    should_encode = F.col("common").isNull() & (
        (ranked[1] == 0) | (ranked[0] > ranked[1] + 1)
    )
    scores = (
        F.zeroifnull(F.sum(F.when(should_encode, count / (n_other_names + 1))))
        for count in other_counts
    )
    word_features_df = (
        attach(
            words_df,
            counts_df.join(F.broadcast(top_word_lookup_df), "word", "left"),
            ["word"],
        )
        .groupBy("banco")
        .agg(F.collect_list("common").alias("words"), F.array(*scores).alias("votes"))
    )
    defaults = {"words": F.array(), "votes": F.array_repeat(F.lit(0.0), len(types))}
    encoded_df = profiles_df.drop("words").join(word_features_df, "banco", "left")
    encoded_df = encoded_df.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )
    return materialize(encoded_df, "votes").withColumn(
        "votes", array_to_vector(F.col("votes"))
    )


def classify_new_institutions(
    landed_df: DataFrame, since: datetime.datetime
) -> DataFrame:
    """Predict the type of each institution first seen on or after ``since``.

    A multinomial logistic regression is trained on the name tokens and size features of earlier
    institutions only. ``actual_type``, the new institution's most frequently reported type, is
    included only for comparison.
    """
    profiles_df = materialize(_build_profiles(landed_df), "profiles")
    is_new = F.col("first_seen") >= local_time(since)
    is_train = ~is_new & F.col("actual_type").isNotNull()
    new_df = profiles_df.filter(is_new)
    train_df = profiles_df.filter(is_train)

    types = sorted(train_df.agg(F.collect_set("actual_type")).first()[0])
    if len(types) < 2:
        fallback_type = (
            F.lit(min(types, default=None)).cast("string").alias("predicted_type")
        )
        fallback_confidence = F.lit(float(len(types))).alias("confidence")
        return new_df.select("banco", "actual_type", fallback_type, fallback_confidence)

    n_words = train_df.select(F.explode("words")).distinct().count()
    n_slots = max(
        _FEWEST_SLOTS, min(_MOST_WEIGHTS // len(types), _SLOTS_PER_WORD * n_words)
    )
    feature_cols = ["terms", *_SIZE_FEATURES]
    if n_words > (n_top_words := n_slots // _SLOTS_PER_WORD):
        profiles_df = _target_encode_words(profiles_df, is_train, types, n_top_words)
        new_df = profiles_df.filter(is_new)
        train_df = profiles_df.filter(is_train)
        feature_cols.append("votes")
    stages = [
        StringIndexer(inputCol="actual_type", outputCol="label"),
        HashingTF(
            inputCol="words", outputCol="terms", numFeatures=n_slots, binary=True
        ),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.001, standardization=False, maxIter=40, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=model.stages[0].labels
    )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    predictions_df = label_decoder.transform(
        model.transform(new_df.withColumnRenamed("actual_type", "listed"))
    )
    return predictions_df.select(
        "banco", F.col("listed").alias("actual_type"), "predicted_type", confidence
    )


def peer_groups(
    figures_df: DataFrame, n_groups: int = 6, n_starts: int = 4
) -> DataFrame:
    """Cluster institutions by loan balance, deposit balance and market count using k-means.

    A single run can converge to a poor local optimum, so the lowest-cost model of ``n_starts`` runs
    is used. With at most ``n_groups`` distinct points, each point forms its own group.
    """
    features_df = materialize(
        filter_active(figures_df).groupBy("banco").agg(*_size_feature_aggregates()),
        "points",
    )
    distinct_points = features_df.select(*_SIZE_FEATURES).distinct().take(n_groups + 1)
    if len(distinct_points) <= n_groups:
        groups = [
            (*point, group_id) for group_id, point in enumerate(sorted(distinct_points))
        ]
        schema = ", ".join(
            [*(f"{name} double" for name in _SIZE_FEATURES), "peer_group int"]
        )
        return attach(
            features_df,
            literal_table(figures_df.sparkSession, groups, schema),
            _SIZE_FEATURES,
        )
    vectors_df = VectorAssembler(
        inputCols=_SIZE_FEATURES, outputCol="features"
    ).transform(features_df)
    models = run_concurrently(
        figures_df.sparkSession,
        lambda seed: KMeans(k=n_groups, seed=seed, predictionCol="peer_group").fit(
            vectors_df
        ),
        range(n_starts),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors_df).drop("features")
