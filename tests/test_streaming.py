"""Test that streaming results match batch results across micro-batches, failures and restarts."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reportlake.operators.star import stack_products
from reportlake.plans import duckdb_sql as plans_sql
from reportlake.schemas import FACT, INSTITUTIONS, PERIODS, PRODUCTS, REPORT_SCHEMA
from reportlake.sources.delimited import HEADER, parse_lines, stream_deliveries
from reportlake.sources.tables import read_landed, stream_landed, stream_table
from reportlake.storage import files
from reportlake.storage.batch_tables import BATCH_COLUMN
from reportlake.storage.lake import CURATED, LANDING
from reportlake.streaming import duckdb_sql
from reportlake.streaming.ingest import WorkbookExtraction, start_zone_streams
from reportlake.streaming.monitoring import DailyIntake, ReportPairing
from reportlake.streaming.rankings import MarketTotals, StarRefresh
from tests import awkward, plain_python
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_flaky_touch,
    make_landed_df,
    landed_row,
    measure_shuffle_bytes,
    count_rows_per_file,
    write_table,
)


def write_delivery(input_dir: Path, batch_index: int, *table_names: str) -> None:
    """Write every second row of the edge-case tables, so that reports span both deliveries."""
    tables = awkward.tables()
    for name in table_names:
        write_table(
            input_dir / f"{name}.parquet" / f"{batch_index}.parquet",
            name,
            tables[name][batch_index::2],
        )


def run_with_failure_and_restart(
    make_job, make_stream, input_dir, table_names, last_write, monkeypatch
):
    """Process one delivery, inject a failure at the last write of the next, and restart the job."""
    monkeypatch.setattr(
        files, "touch", make_flaky_touch(files.touch, f"{last_write}/piece=1_")
    )
    write_delivery(input_dir, 0, *table_names)
    committed_rows = to_multiset(make_job().catch_up(make_stream()))
    write_delivery(input_dir, 1, *table_names)
    with pytest.raises(StreamingQueryException, match="storage lost"):
        make_job().catch_up(make_stream())
    assert committed_rows and to_multiset(make_job().read()) == committed_rows
    job = make_job()
    job.catch_up(make_stream())
    return job


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    def run_job(job_class, last_write: str):
        input_dir = tmp_path / "inbox"
        return run_with_failure_and_restart(
            lambda: job_class(spark, str(tmp_path / "job")),
            lambda: stream_landed(spark, str(input_dir)),
            input_dir,
            PRODUCTS,
            last_write,
            monkeypatch,
        )

    return run_job


@pytest.mark.parametrize(
    ("job_class", "last_write", "sql"),
    [
        (MarketTotals, "totals", duckdb_sql.MARKET_TOTALS),
        (DailyIntake, "days", duckdb_sql.DAILY_INTAKE),
        (ReportPairing, "reports", duckdb_sql.REPORT_STATUS),
    ],
    ids=["totals", "intake", "pairing"],
)
def test_aggregates_recover_from_failure(
    interrupted, awkward_tables, job_class, last_write, sql
):
    assert_matches_sql(interrupted(job_class, last_write).read(), sql, awkward_tables)


def test_star_schema_and_quarantine_recover_from_failure(interrupted, awkward_tables):
    job = interrupted(StarRefresh, f"published/{FACT}")
    assert_matches_sql(job.read(), plans_sql.PUBLISHED_FACT, awkward_tables)
    institutions_df = job.published.read(INSTITUTIONS).drop(BATCH_COLUMN)
    assert_matches_sql(
        institutions_df, plans_sql.PUBLISHED_INSTITUTIONS, awkward_tables
    )
    for name, sql in {
        FACT: plans_sql.RANKING_FACT,
        PERIODS: plans_sql.PERIOD_DIMENSION,
    }.items():
        combined_df = job.published.read(name).unionByName(job.quarantine.read(name))
        assert_matches_sql(combined_df.drop(BATCH_COLUMN), sql, awkward_tables)


def test_workbook_extraction_recovers_from_failure(
    spark, awkward_tables, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    job = run_with_failure_and_restart(
        lambda: WorkbookExtraction(spark, str(tmp_path / "job")),
        lambda: stream_table(spark, str(input_dir), "workbook_files"),
        input_dir,
        ["workbook_files"],
        "rows",
        monkeypatch,
    )
    assert to_multiset(job.read()) == Counter(plain_python.long_rows(awkward_tables))
    assert list(to_multiset(job.refused.read().select("workbook")).values()) == [1] * 4


def test_text_is_landed_and_curated_once_across_restarts(
    spark, awkward_tables, lake, tmp_path
):
    input_dir = tmp_path / "inbox"
    for batch_index in (0, 1):
        write_delivery(input_dir, batch_index, "workload_lines")
        lines_df = stream_table(spark, str(input_dir), "workload_lines")
        for query in start_zone_streams(
            {product: parse_lines(lines_df, product) for product in PRODUCTS}, lake
        ):
            query.awaitTermination()
    for zone, sql in {
        LANDING: plans_sql.LANDING_ROWS,
        CURATED: duckdb_sql.CURATED_RECORDS,
    }.items():
        zone_df = stack_products(
            {product: lake.read(zone, product, REPORT_SCHEMA) for product in PRODUCTS}
        )
        assert_matches_sql(zone_df, sql, awkward_tables)


def test_running_streams_ingest_new_files(spark, lake, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    streams = {"depositos": stream_deliveries(spark, str(input_dir), "depositos")}
    active_queries = start_zone_streams(streams, lake, every="200 milliseconds")
    try:
        for count, sender in enumerate(["north", "south"], start=1):
            upload_path = input_dir / "_upload"
            upload_path.write_text(f"{HEADER}\n{sender}|- - -")
            upload_path.rename(input_dir / f"{sender}_depositos.csv")
            for query in active_queries:
                query.processAllAvailable()
            curated_df = lake.read(CURATED, "depositos", REPORT_SCHEMA)
            assert [row.cartera for row in curated_df.collect()] == ["0"] * count
    finally:
        for query in active_queries:
            query.stop()


def test_market_totals_shuffle_size_stays_close_to_input_size(
    spark, small_tables, tmp_path
):
    landed_df = read_landed(spark, small_tables)
    job = MarketTotals(spark, str(tmp_path))
    baseline_bytes = measure_shuffle_bytes(
        spark, landed_df.repartition("market_id").toArrow
    )
    assert (
        measure_shuffle_bytes(spark, lambda: job.process(landed_df, 0))
        < 1.5 * baseline_bytes
    )
    assert_matches_sql(job.read(), duckdb_sql.MARKET_TOTALS, small_tables)


def test_unparseable_correction_of_only_figure_retracts_monthly_total(spark, tmp_path):
    job = MarketTotals(spark, str(tmp_path))
    job.process(make_landed_df(spark, [landed_row(1)]), 0)
    assert job.read().count() == 1
    job.process(make_landed_df(spark, [landed_row(2, cartera="n/d")]), 1)
    assert job.read().isEmpty()


@pytest.mark.parametrize(
    "job_class", [MarketTotals, DailyIntake, ReportPairing, StarRefresh]
)
def test_incremental_batch_has_low_write_amplification(
    spark, small_tables, tmp_path, job_class
):
    landed_df = read_landed(spark, small_tables)
    job = job_class(spark, str(tmp_path))
    job.process(landed_df, 0)
    counts_before = count_rows_per_file(tmp_path)
    report_df = landed_df.filter(F.col("report_id") == landed_df.first().report_id)
    job.process(
        report_df.withColumns({"report_id": F.lit(10**12), "cartera": F.lit("7")}), 1
    )
    rows_written = (count_rows_per_file(tmp_path) - counts_before).total()
    assert 0 < rows_written <= min(report_df.count() + 8, counts_before.total() / 20)
