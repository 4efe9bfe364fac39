"""Tests for incremental table loads with out-of-order, replayed and failed batches."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reportlake.execution import persisted
from reportlake.incremental import archive, batches, current, duckdb_sql, queries
from reportlake.incremental.star import IncrementalStarSchema
from reportlake.operators.star import build_star, replace_markers
from reportlake.schemas import FACT
from reportlake.sources.tables import literal_table, read_landed
from reportlake.storage import files
from reportlake.storage.batch_tables import (
    BATCH_COLUMN,
    AppendTable,
    MergeTable,
    keep_latest_batch,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_flaky_touch,
    make_landed_df,
    landed_row,
    physical_plan,
    session_settings,
    measure_shuffle_bytes,
    count_rows_per_file,
)

LATER_TIMESTAMP = datetime.datetime(2024, 5, 1)


def test_batches_contain_each_row_exactly_once(spark, awkward_tables):
    landed_df = read_landed(spark, awkward_tables)
    report_batches = batches.split_by_report(landed_df, 3)
    assert len(report_batches) == 3
    yearly_batches = batches.split_by_arrival_year(landed_df).values()
    for batch_dfs in (
        report_batches,
        batches.split_by_arrival(landed_df, 3),
        yearly_batches,
    ):
        batch_rows = [to_multiset(batch_df) for batch_df in batch_dfs]
        assert all(batch_rows)
        assert sum(batch_rows[1:], batch_rows[0]) == to_multiset(landed_df)


def test_upserts_are_order_independent_and_idempotent(spark, awkward_tables, tmp_path):
    landed_df = read_landed(spark, awkward_tables)
    table = current.figures_table(spark, str(tmp_path))
    for remainder in (2, 0, 1, 2):
        current.upsert_figures(
            table, landed_df.filter(F.col("row_no") % 3 == remainder)
        )
    assert_matches_sql(
        table.read().drop("row_no"), duckdb_sql.LATEST_FIGURES, awkward_tables
    )


def test_correction_replaces_only_matching_slice(spark, tmp_path):
    table = current.slices_table(spark, str(tmp_path))
    original = [
        landed_row(1, 0, banco="Alfa"),
        landed_row(1, 1, banco="Beta"),
        landed_row(1, 2, banco="Beta", periodo="31/01/2022"),
        landed_row(2, 0, market_id=2, banco="Gamma"),
    ]
    correction = [landed_row(0, 0, received_at=LATER_TIMESTAMP, banco="Alfa")]
    for rows in (original, correction):
        current.replace_slices(table, make_landed_df(spark, rows))
    assert count_rows_per_file(tmp_path).total() == len(original) + len(correction)
    expected = {(0, "Alfa"): 1, (1, "Beta"): 1, (2, "Gamma"): 1}
    assert to_multiset(table.read().select("report_id", "banco")) == expected

    current.replace_slices(table, make_landed_df(spark, original))
    assert to_multiset(table.read().select("report_id", "banco")) == expected


def test_upsert_and_month_lookup_handle_mistyped_year(spark, tmp_path):
    table = current.figures_table(spark, str(tmp_path), "period_month")
    for report_id in (2, 1):
        batch_df = make_landed_df(spark, [landed_row(report_id, periodo="31/12/0202")])
        current.upsert_figures(table, batch_df)
    month_df = spark.sql("SELECT DATE '0202-12-01' AS period_month")
    assert [row.report_id for row in table.read_matching(month_df).collect()] == [2]


def test_merge_failure_before_commit_marker_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = current.figures_table(spark, str(tmp_path))
    current.upsert_figures(table, make_landed_df(spark, [landed_row(cartera="1")]))
    monkeypatch.setattr(files, "touch", make_flaky_touch(files.touch, "piece=1_"))
    uncommitted_rows = [
        landed_row(2, cartera="2"),
        landed_row(2, 1, periodo="31/01/2022"),
    ]
    with pytest.raises(OSError):
        current.upsert_figures(table, make_landed_df(spark, uncommitted_rows))
    assert [row.monto for row in table.read().collect()] == [1]

    current.upsert_figures(table, make_landed_df(spark, [landed_row(3, cartera="3")]))
    assert [row.monto for row in table.read().collect()] == [3]


def test_star_schema_load_resumes_from_failed_batch(
    spark, awkward_tables, tmp_path, monkeypatch
):
    landed_df = read_landed(spark, awkward_tables)
    yearly_batches = batches.split_by_arrival_year(landed_df)
    monkeypatch.setattr(
        files, "touch", make_flaky_touch(files.touch, f"{FACT}/piece=2024_")
    )
    with pytest.raises(OSError):
        IncrementalStarSchema(spark, str(tmp_path)).load(yearly_batches)

    star = IncrementalStarSchema(spark, str(tmp_path))
    assert star.loaded_batches() == {2022, 2023}
    committed_files = set(tmp_path.glob("*/piece=202[23]_*/**/part-*"))
    assert committed_files
    star.load(yearly_batches)
    star.load({2030: yearly_batches[2023]})
    assert set(tmp_path.glob("*/piece=202[23]_*/**/part-*")) == committed_files
    for name, rebuilt_df in build_star(replace_markers(landed_df)).items():
        assert to_multiset(star.read(name).drop(BATCH_COLUMN)) == to_multiset(
            rebuilt_df
        )


@pytest.mark.parametrize(
    ("make_table", "load"),
    [
        (current.figures_table, current.upsert_figures),
        (current.slices_table, current.replace_slices),
    ],
)
def test_incremental_report_load_avoids_write_amplification(
    spark, small_tables, tmp_path, make_table, load
):
    landed_df = read_landed(spark, small_tables)
    table = make_table(spark, str(tmp_path))
    load(table, landed_df)
    before = count_rows_per_file(tmp_path)
    report_df = landed_df.filter(F.col("report_id") == landed_df.first().report_id)
    load(table, report_df.withColumn("report_id", F.lit(10**12)))
    assert (
        0
        < (count_rows_per_file(tmp_path) - before).total()
        <= report_df.count()
        < before.total() / 20
    )


def test_auto_compaction_limits_directory_count(spark, tmp_path):
    schema = "key int, value int"
    table = MergeTable(
        spark, str(tmp_path), StructType.fromDDL(schema), keep_latest_batch(["key"])
    )
    for batch_id in range(26):
        table.append(batch_id, literal_table(spark, [(batch_id % 3, batch_id)], schema))
        assert len(list(tmp_path.iterdir())) == sum(divmod(batch_id + 1, 8))
    table.append(3, literal_table(spark, [(9, 9)], schema))
    assert table.batches() == list(range(26))
    assert dict(table.read().collect()) == {0: 24, 1: 25, 2: 23}


def test_superseded_directories_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path
):
    df = spark.range(3)
    AppendTable(spark, str(tmp_path), df.schema).append(0, df)
    (previous_run_dir,) = tmp_path.iterdir()
    table = AppendTable(spark, str(tmp_path), df.schema)
    table.append(1, df)
    table.compact()
    assert table.superseded_folders() == [f"file:{previous_run_dir}"]
    assert to_multiset(table.read()) == {
        (value, batch_id): 1 for value in range(3) for batch_id in (0, 1)
    }


def test_small_batch_lookup_does_not_shuffle_stored_rows(spark, tmp_path):
    stored_df = spark.range(50_000)
    table = AppendTable(spark, str(tmp_path), stored_df.schema)
    table.append(0, stored_df)
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}),
        persisted(stored_df.filter(F.col("id") < 5)) as keys_df,
    ):
        matched_df = table.read_matching(keys_df)
        assert (
            "Exchange hashpartitioning" not in physical_plan(matched_df)
            and matched_df.count() == 5
        )


def test_archive_load_compaction_and_read_use_one_shuffle(spark, small_tables):
    baseline_bytes = measure_shuffle_bytes(
        spark, read_landed(spark, small_tables).repartition("market_id").toArrow
    )
    query = queries.compact_report_history
    assert (
        measure_shuffle_bytes(spark, lambda: query(spark, small_tables).toArrow())
        < 1.5 * baseline_bytes
    )


def test_archive_compaction_is_atomic_and_allows_later_appends(
    spark, awkward_tables, tmp_path, monkeypatch
):
    retention_cutoff = datetime.datetime(2024, 1, 1)
    table = archive.archive_table(spark, str(tmp_path))
    first_df, second_df, third_df = batches.split_by_report(
        read_landed(spark, awkward_tables), 3
    )
    for batch_id, batch_df in enumerate([third_df, first_df, third_df]):
        table.append(batch_id, batch_df)
    before = count_rows_per_file(tmp_path), to_multiset(table.read())
    monkeypatch.setattr(files, "touch", make_flaky_touch(files.touch, "piece=0_2_"))
    with pytest.raises(OSError):
        archive.compact_archive(table, retention_cutoff)
    assert (count_rows_per_file(tmp_path), to_multiset(table.read())) == before

    archive.compact_archive(table, retention_cutoff)
    table.append(3, second_df.unionByName(first_df))
    for _ in range(2):
        archive.compact_archive(table, retention_cutoff)
        n_rows = assert_matches_sql(
            table.read(), duckdb_sql.RETAINED_HISTORY, awkward_tables
        )
        assert list(count_rows_per_file(tmp_path).values()) == [n_rows]
