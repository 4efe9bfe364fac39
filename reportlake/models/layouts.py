"""Infer the layout of report sheets that have no layout definition yet.

Known layouts identify the label, title and institution rows of their sheets. A random forest is
trained to classify rows from the content of each row and its two neighbours. Row position is not a
feature, so the model generalises to report formats with different positions.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.functions.cells import TOTAL_PREFIX, cell
from reportlake.functions.measures import is_number, ratio, replace_marker
from reportlake.functions.periods import period_date
from reportlake.layouts import NAME_COL
from reportlake.operators.ordered import look_back, with_number_bands
from reportlake.operators.reshape import SHEET_KEYS
from reportlake.operators.skew import has_large_group
from reportlake.storage.scratch import materialize

_OTHER = 0.0
_LABELS = 1.0
_TITLE = 2.0
_INSTITUTION = 3.0
_CONTEXT_POSITIONS = ("above", "own", "below")


def _row_features() -> dict[str, Column]:
    """Return row feature expressions that are independent of the sheet's width."""
    name, values = cell(NAME_COL), F.col("values")

    def fraction_matching(predicate) -> Column:
        return F.round(ratio(F.size(F.filter(values, predicate)), F.size(values)), 1)

    return {
        "named": name != "",
        "capitals": ~name.rlike(r"\p{Ll}"),
        "total": name.startswith(TOTAL_PREFIX),
        "has_values": F.size(values) > 0,
        "numbers": fraction_matching(lambda text: is_number(replace_marker(text))),
        "dates": fraction_matching(lambda text: period_date(text).isNotNull()),
    }


def _extract_row_features(rows: DataFrame) -> DataFrame:
    """Add features for each row and its neighbours, and the indexes of its non-empty values."""
    positions = F.transform(
        "cells", lambda text, i: F.when((i > NAME_COL) & (text != ""), i)
    )
    features = F.struct(
        *(expr.cast("double").alias(name) for name, expr in _row_features().items())
    )
    if has_large_group(rows, SHEET_KEYS):
        rows = with_number_bands(rows, "row_idx")
    features_df = (
        rows.withColumn("filled", F.array_compact(positions))
        .withColumn("values", F.transform("filled", lambda i: cell(i)))
        .withColumn("own", features)
        .drop("cells", "values")
    )
    for position, descending in (("above", False), ("below", True)):
        lasts = {position: F.col("own")}
        features_df = look_back(
            features_df, SHEET_KEYS, ["row_idx"], lasts=lasts, descending=descending
        )
    flattened_features = {
        f"{position}_{name}": F.zeroifnull(F.col(position)[name])
        for position in _CONTEXT_POSITIONS
        for name in _row_features()
    }
    return features_df.withColumns(flattened_features).drop(*_CONTEXT_POSITIONS)


def _label_rows(features_df: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the rows of sheets with a known layout, with their role as the training ``label``."""
    title_idx = F.col("skip_rows") + F.col("title_row")
    section = F.struct(
        title_idx.alias("title"), (title_idx + F.col("n_rows")).alias("end")
    )
    layouts_df = bands.groupBy("sheet").agg(
        F.collect_set("skip_rows").alias("label_rows"),
        F.collect_set(section).alias("sections"),
    )
    row_idx = F.col("row_idx")
    role = (
        F.when(F.array_contains("label_rows", row_idx), _LABELS)
        .when(F.array_contains("sections.title", row_idx), _TITLE)
        .when(
            F.exists("sections", lambda s: row_idx.between(s["title"], s["end"])),
            _INSTITUTION,
        )
        .otherwise(_OTHER)
    )
    return features_df.join(layouts_df, "sheet").withColumn("label", role)


def _build_sections(predictions_df: DataFrame) -> DataFrame:
    """Build one section per title from the preceding label row and following institution rows."""
    role = F.col("prediction")
    row_idx = F.col("row_idx")
    forward_filled_df = look_back(
        predictions_df.filter(role != _OTHER),
        SHEET_KEYS,
        ["row_idx"],
        lasts={
            "skip_rows": F.when(role == _LABELS, row_idx),
            "label_cols": F.when(role == _LABELS, F.col("filled")),
            "title": F.when(role == _TITLE, row_idx),
        },
    )
    title_idx = F.col("title")
    skip_rows = F.col("skip_rows")
    return (
        forward_filled_df.filter((role == _INSTITUTION) & (title_idx > skip_rows))
        .groupBy(
            *SHEET_KEYS,
            skip_rows,
            (title_idx - skip_rows).alias("title_row"),
            "label_cols",
        )
        .agg(
            F.max(row_idx - title_idx).alias("n_rows"),
            F.avg("confidence").alias("confidence"),
        )
        .select(
            *SHEET_KEYS, "skip_rows", "title_row", "n_rows", "label_cols", "confidence"
        )
    )


def propose_layouts(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Predict sections, in ``report_layouts`` format, for sheets whose name is not in ``bands``.

    Non-report sheets, such as notes, produce no sections. The result is empty if no sheet has a
    known layout. ``confidence`` is the mean predicted probability of a section's institution rows.
    """
    features_df = materialize(_extract_row_features(rows), "rows")
    feature_cols = [
        f"{position}_{name}"
        for position in _CONTEXT_POSITIONS
        for name in _row_features()
    ]
    # Millions of rows share the same features, so train on distinct examples weighted by count.
    examples_df = (
        _label_rows(features_df, bands).groupBy("label", *feature_cols).count()
    )
    training_df = materialize(examples_df, "looks")
    unlabelled_df = features_df.join(bands, "sheet", "left_anti")
    if training_df.isEmpty():
        default_prediction = {"prediction": F.lit(_OTHER), "confidence": F.lit(0.0)}
        return _build_sections(unlabelled_df.withColumns(default_prediction))
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestClassifier(
            numTrees=25, maxDepth=6, bootstrap=False, weightCol="count", seed=0
        ),
    ]
    predictions_df = Pipeline(stages=stages).fit(training_df).transform(unlabelled_df)
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return _build_sections(predictions_df.withColumn("confidence", confidence))
