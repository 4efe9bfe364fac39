"""Test model accuracy against baselines on held-out data, data leakage and empty input."""

import datetime

import pytest
from pyspark.sql import functions as F

from reportlake.models import (
    duckdb_sql,
    exits,
    forecast,
    institutions,
    layouts,
    queries,
    renames,
)
from reportlake.operators.figures import FIGURE_KEYS, get_latest_figures
from reportlake.sources.tables import (
    TABLE_SCHEMAS,
    literal_table,
    read_landed,
    read_table,
)
from tests.support import (
    as_sheet_rows,
    assert_matches_sql,
    to_multiset,
    make_landed_df,
    landed_row,
)

NEW_TIMESTAMP = datetime.datetime(2024, 6, 1)


def collect_by_key(df, value_col: str) -> dict:
    keys = [name for name in FIGURE_KEYS if name in df.columns]
    return {row[:-1]: row[-1] for row in df.select(*keys, value_col).collect()}


def perturb_future_rows(figures_df, origin: str):
    """Drop about half of the rows after ``origin`` and halve the other amounts after it."""
    is_future = F.col("period_month") > origin
    sampled_df = figures_df.where(~is_future | (F.hash("banco") < 0))
    halved = (F.col("monto") / 2).cast("decimal(10,2)")
    return sampled_df.withColumn(
        "monto", F.when(is_future, halved).otherwise(F.col("monto"))
    )


def test_forecast_beats_last_value_baseline(spark, small_tables):
    pdf = queries.forecast_balances(spark, small_tables).toPandas()
    assert (pdf.groupby(["tipoproducto", "market_id", "banco"]).size() == 3).all()
    assert pdf.forecast.between(0, 1e12).all()
    amounts = pdf[["origin_monto", "actual_monto", "forecast"]].astype(float)
    observed = amounts.query("actual_monto > 0")
    median_errors = observed.div(observed.actual_monto, axis=0).sub(1).abs().median()
    assert len(observed) > 1000
    assert median_errors.forecast < 0.8 * median_errors.origin_monto


def test_forecast_captures_trend_and_seasonality_despite_unit_error(spark):
    def balance(growth_rate: float, month: int) -> float:
        return 1e5 * (1 + growth_rate) ** month * (1.1 if month % 12 == 11 else 1)

    rows = [
        landed_row(
            banco=f"Caja {i}",
            periodo=f"28/{month % 12 + 1:02}/{2022 + month // 12}",
            cartera=str(
                balance((i - 30) / 2000, month) / (1000 if (i, month) == (5, 0) else 1)
            ),
        )
        for i in range(61)
        for month in range(36)
        if (i + month) % 17
    ]
    results = (
        forecast.backtest(get_latest_figures(make_landed_df(spark, rows)))
        .dropna()
        .collect()
    )
    assert len(results) > 150
    for row in results:
        assert row.forecast == pytest.approx(float(row.actual_monto), rel=0.01)


def test_forecast_does_not_leak_future_data(spark, tiny_tables):
    figures_df = get_latest_figures(read_landed(spark, tiny_tables))
    perturbed_df = forecast.backtest(perturb_future_rows(figures_df, "2024-09-01"))
    assert collect_by_key(perturbed_df, "forecast") == collect_by_key(
        forecast.backtest(figures_df), "forecast"
    )


def test_exit_risk_auc_exceeds_threshold(spark, full_tables):
    pdf = queries.predict_market_exit(spark, full_tables).toPandas()
    assert pdf.risk.between(0, 1).all()
    pdf = pdf.dropna()
    exited = pdf.exited.astype(bool)
    u_statistic = pdf.risk.rank()[exited].sum() - exited.sum() * (exited.sum() + 1) / 2
    assert exited.sum() > 100
    assert u_statistic / exited.sum() / (~exited).sum() > 0.7


def test_exit_risk_does_not_leak_future_data(spark, tiny_tables):
    figures_df = get_latest_figures(read_landed(spark, tiny_tables))
    risks = collect_by_key(exits.predict_exit_risk(figures_df), "risk")
    assert len(set(risks.values())) > 1
    perturbed_df = perturb_future_rows(figures_df, "2024-06-01")
    assert collect_by_key(
        exits.predict_exit_risk(perturbed_df), "risk"
    ) == pytest.approx(risks)


def test_exit_is_labeled_only_when_market_reported(spark):
    june = {"periodo": "30/06/2022"}
    rows = [
        *(landed_row(banco=name) for name in ("Stays", "Vanishes", "Zero")),
        landed_row(market_id=2, banco="Unknown"),
        landed_row(banco="Stays", **june),
        landed_row(banco="Zero", cartera="- - -", **june),
    ]
    predictions = exits.predict_exit_risk(
        get_latest_figures(make_landed_df(spark, rows))
    ).collect()
    expected = {"Stays": False, "Vanishes": True, "Zero": True, "Unknown": None}
    assert {row.banco: row.exited for row in predictions} == expected


def test_institution_classifier_beats_majority_class_baseline(spark, full_tables):
    pdf = queries.classify_institution_type(spark, full_tables).toPandas().dropna()
    assert len(pdf) > 100 and pdf.confidence.between(0, 1).all()
    baseline_accuracy = pdf.actual_type.value_counts(normalize=True).max()
    assert (pdf.predicted_type == pdf.actual_type).mean() > baseline_accuracy + 0.25


def test_classifier_ignores_labels_of_new_institutions(spark):
    label_by_word = {"Banco": "bancos ", "Caja": "CAJAS"}
    rows = [
        landed_row(banco=f"{word} {i}x", tipo_entidad=label)
        for word, label in label_by_word.items()
        for i in range(5)
    ]
    rows += [
        landed_row(
            banco="Caja Nueva", tipo_entidad="FONDOS", received_at=NEW_TIMESTAMP
        ),
        landed_row(banco="Banco Nuevo", tipo_entidad=None, received_at=NEW_TIMESTAMP),
        landed_row(banco="Banco 0x", received_at=NEW_TIMESTAMP),
    ]
    predictions_df = institutions.classify_new_institutions(
        make_landed_df(spark, rows), queries.NEW_INSTITUTIONS_SINCE
    )
    assert set(to_multiset(predictions_df.drop("confidence"))) == {
        ("Caja Nueva", "FONDOS", "CAJAS"),
        ("Banco Nuevo", None, "BANCOS"),
    }


def test_classifier_uses_rare_words_in_large_vocabulary(spark):
    common_names = [" ".join(f"w{10 * i + j}" for j in range(10)) for i in range(500)]
    rows = [
        landed_row(
            banco=f"{name} {'.' * variant}",
            tipo_entidad=["BANCOS", "CAJAS"][variant % 2],
        )
        for name in common_names
        for variant in range(4)
    ]
    for word, label in {"zarzal": "CAJAS", "yunque": "BANCOS"}.items():
        rows += [
            landed_row(banco=f"w0 {word}{'.' * variant}", tipo_entidad=label)
            for variant in (1, 2)
        ]
        rows.append(
            landed_row(
                banco=f"w0 {word}", tipo_entidad=label, received_at=NEW_TIMESTAMP
            )
        )
    landed_df = make_landed_df(spark, rows)
    predictions = institutions.classify_new_institutions(
        landed_df, queries.NEW_INSTITUTIONS_SINCE
    ).collect()
    assert [row.predicted_type == row.actual_type for row in predictions] == [
        True,
        True,
    ]


def test_classifier_bounds_model_size_without_dropping_rare_words(spark, monkeypatch):
    original_fit = institutions.LogisticRegression.fit
    weight_counts = []

    def spy_fit(self, df):
        model = original_fit(self, df)
        weight_counts.append(model.numFeatures * model.numClasses)
        return model

    monkeypatch.setattr(institutions.LogisticRegression, "fit", spy_fit)
    common_names = [" ".join(f"w{10 * i + j}" for j in range(10)) for i in range(7_000)]
    rows = [
        landed_row(
            banco=f"{name} {'.' * variant}",
            tipo_entidad=["BANCOS", "CAJAS"][variant % 2],
        )
        for name in common_names
        for variant in range(4)
    ]
    for word, label in {"zarzal": "CAJAS", "yunque": "BANCOS"}.items():
        rows += [
            landed_row(banco=f"w0 {word}{'.' * variant}", tipo_entidad=label)
            for variant in (1, 2)
        ]
        rows.append(
            landed_row(
                banco=f"w0 {word}", tipo_entidad="CAJAS", received_at=NEW_TIMESTAMP
            )
        )
    rows.append(landed_row(banco="?", received_at=NEW_TIMESTAMP))
    predictions_df = institutions.classify_new_institutions(
        make_landed_df(spark, rows), queries.NEW_INSTITUTIONS_SINCE
    )
    actual = dict(predictions_df.select("banco", "predicted_type").collect())
    assert actual.pop("?") and actual == {"w0 zarzal": "CAJAS", "w0 yunque": "BANCOS"}
    assert 0 < max(weight_counts) < 530_000


@pytest.mark.parametrize("known_type", ["BANCOS", None])
def test_classifier_handles_one_or_zero_classes(spark, known_type):
    rows = [
        landed_row(tipo_entidad=known_type),
        landed_row(banco="Nueva", received_at=NEW_TIMESTAMP),
    ]
    predictions_df = institutions.classify_new_institutions(
        make_landed_df(spark, rows), queries.NEW_INSTITUTIONS_SINCE
    )
    assert [row.predicted_type for row in predictions_df.collect()] == [known_type]


def test_peer_groups_form_six_compact_clusters(spark, small_tables):
    pdf = queries.cluster_peer_groups(spark, small_tables).toPandas().set_index("banco")
    points = pdf.drop(columns="peer_group")
    centroids = points.groupby(pdf.peer_group).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (sq_distances.argmin(axis=1) == pdf.peer_group).mean() > 0.95
    assert (
        sq_distances.min(axis=1).sum()
        < 0.1 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_peer_groups_recover_synthetic_clusters(spark):
    rows = [
        landed_row(banco=f"{magnitude}-{i}", cartera=str(10**magnitude * (10 + i) / 10))
        for magnitude in range(1, 7)
        for i in range(4)
    ]
    assignments = institutions.peer_groups(
        get_latest_figures(make_landed_df(spark, rows))
    ).collect()
    assert len({row.peer_group for row in assignments}) == 6
    assert len({(row.banco[0], row.peer_group) for row in assignments}) == 6


@pytest.mark.parametrize(
    ("balances", "groups"), [("1", [0]), ("15", [0, 1]), ("5115", [1, 0, 0, 1])]
)
def test_peer_groups_handle_fewer_institutions_than_clusters(spark, balances, groups):
    rows = [
        landed_row(banco=str(i), cartera=balance) for i, balance in enumerate(balances)
    ]
    assignments_df = institutions.peer_groups(
        get_latest_figures(make_landed_df(spark, rows))
    )
    assert [row.peer_group for row in sorted(assignments_df.collect())] == groups


def test_rename_detection_recall_and_precision_on_held_out_notices(spark, full_tables):
    rows = (
        queries.detect_renames(spark, full_tables)
        .dropna(subset="notice_kind")
        .collect()
    )
    actual_renames = [
        row for row in rows if row.notice_kind == "rename" and row.notice_name
    ]
    true_positives = sum(row.proposed_name == row.notice_name for row in actual_renames)
    assert true_positives >= 0.8 * len(actual_renames) >= 40
    assert true_positives >= 0.85 * sum(row.proposed_name is not None for row in rows)


def test_rename_proposals_are_independent_of_future_notices_and_plan(
    spark, small_tables, request
):
    figures_df = get_latest_figures(read_landed(spark, small_tables))
    notices_df = read_table(spark, small_tables, "institution_changes")

    def collect_proposals(known_notices_df) -> dict:
        proposals_df = renames.propose_renames(
            figures_df, known_notices_df, queries.NOTICES_SINCE
        )
        return dict(proposals_df.select("banco", "proposed_name").collect())

    expected = collect_proposals(notices_df)
    request.getfixturevalue("every_group_large")
    assert any(expected.values())
    assert (
        collect_proposals(
            notices_df.where(F.col("effective_on") < queries.NOTICES_SINCE)
        )
        == expected
    )


@pytest.mark.parametrize("tables", ["small_tables", "full_tables"])
def test_infers_layouts_of_held_out_forms(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rows_df, bands_df = (
        read_table(spark, tables_dir, name) for name in ("sheet_rows", "report_layouts")
    )
    is_held_out = F.col("sheet").isin("7310", "7311")
    proposals_df = layouts.propose_layouts(rows_df, bands_df.where(~is_held_out)).drop(
        "confidence"
    )
    sheets_df = rows_df.select("workbook", "sheet").distinct()
    expected = to_multiset(
        sheets_df.join(bands_df.where(is_held_out), "sheet").select(
            proposals_df.columns
        )
    )
    actual = to_multiset(proposals_df)
    assert (actual & expected).total() >= 0.95 * expected.total() > 0
    assert {section[1] for section in actual} == {"7310", "7311", "Hoja1"}


def make_form_sheet(
    name: str, skip_rows: int, label_cols: list[int], section_sizes: list[int]
):
    """Return the rows of one report form sheet and the layout bands that describe it."""

    def make_row(text: str = "", *values: str) -> list[str]:
        cells = ["", text, *[""] * (label_cols[-1] + 1)]
        for col in label_cols:
            cells[col : col + len(values)] = values
        return cells

    grid = [make_row("Cuadro")] * skip_rows + [
        make_row("ENTIDAD", "44561.0"),
        make_row("", "Saldo", "%", "No."),
    ]
    bands = []
    for size in section_sizes:
        title_row = len(grid) - skip_rows
        bands.append(
            (title_row, name, "depositos", skip_rows, title_row, size, label_cols)
        )
        data_rows = [
            make_row(f"Caja {i}", *["- - -" if i == 3 else "5.0"] * 3)
            for i in range(size)
        ]
        grid += [
            make_row("CAJAS"),
            *data_rows,
            make_row("TOTAL CAJAS", "9.0"),
            make_row(),
        ]
    return as_sheet_rows("workbook", name, grid), bands


@pytest.mark.parametrize("long_sheets", [False, True])
def test_infers_shifted_layout_and_ignores_notes_sheet(spark, request, long_sheets):
    if long_sheets:
        request.getfixturevalue("every_group_large")
    known_rows, known_bands = make_form_sheet("known", 4, [2, 5, 8], [6, 1, 3])
    new_rows, new_bands = make_form_sheet("new", 1, [3, 7], [2, 9])
    note_rows = as_sheet_rows(
        "workbook", "notes", [["1.0", "A note"], [], ["2.0", "Another"]]
    )
    rows_df = literal_table(
        spark, known_rows + new_rows + note_rows, TABLE_SCHEMAS["sheet_rows"]
    )
    bands_df = literal_table(spark, known_bands, TABLE_SCHEMAS["report_layouts"])
    proposals_df = layouts.propose_layouts(rows_df, bands_df).drop(
        "workbook", "confidence"
    )
    assert sorted(map(tuple, proposals_df.collect())) == [
        ("new", *band[3:]) for band in new_bands
    ]


def test_no_layout_is_proposed_without_known_sheets(spark, empty_tables):
    assert queries.learn_sheet_layouts(spark, empty_tables).isEmpty()


SCORING_QUERIES = {
    queries.forecast_balances: (duckdb_sql.FORECAST_CASES, {"forecast": (0, 1e300)}),
    queries.predict_market_exit: (duckdb_sql.EXIT_CASES, {"risk": (0, 1)}),
    queries.classify_institution_type: (
        duckdb_sql.NEW_INSTITUTIONS,
        {"confidence": (0, 1)},
    ),
    queries.cluster_peer_groups: (duckdb_sql.SIZE_FEATURES, {"peer_group": (0, 5)}),
    queries.detect_renames: (duckdb_sql.DISCONTINUED_NAMES, {}),
}


@pytest.mark.parametrize("tables", ["tiny_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("query", SCORING_QUERIES)
def test_scored_rows_match_reference_sql(spark, request, tables, query):
    tables_dir, (sql, score_ranges) = (
        request.getfixturevalue(tables),
        SCORING_QUERIES[query],
    )
    scored_df = query(spark, tables_dir)
    assert_matches_sql(
        scored_df.drop("predicted_type", "proposed_name", *score_ranges),
        sql,
        tables_dir,
    )
    for name, (low, high) in score_ranges.items():
        assert all(low <= row[name] <= high for row in scored_df.collect())
