"""End-to-end tests on real directories: reruns, resumed runs, strict publishing and the CLI."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reportlake import cli
from reportlake.layouts import DEPOSITS_LAYOUT, LOANS_LAYOUT
from reportlake.plans import runs, zones
from reportlake.schemas import FACT, INSTITUTIONS, PERIODS, STAR_SCHEMAS
from reportlake.sources.delimited import HEADER
from reportlake.storage import files
from reportlake.storage.lake import FUNCTIONAL, QUARANTINE, WAREHOUSE, WORKLOAD, Lake
from reportlake.storage.warehouse import Warehouse
from reportlake.streaming.ingest import FolderWatch
from tests.support import to_multiset, make_flaky_touch, report_grid, xml_workbook

ALFA_LINE = "Alfa|1500.25|60.01|1.0|44561.0|BANCOS"
BETA_LINE = "Beta|- - -|- - -|- - -|44592.0|CAJAS"
OVERFLOW_LINE = "Gamma|100000000.0|1.0|2.0|44561.0|BANCOS"


def write_delivery(lake: Lake, *lines: str) -> None:
    folder = Path(lake.zone_path(WORKLOAD))
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "depositos.csv").write_text("\n".join([HEADER, *lines]), "utf-8")
    (folder / "colocaciones.csv").write_text(HEADER, "utf-8")


def published_names(warehouse: Warehouse) -> list[str]:
    return sorted(row.banco for row in warehouse.read(FACT).collect())


@pytest.fixture
def workbook_folder(tmp_path) -> Path:
    folder = tmp_path / "in box"
    for layout in (DEPOSITS_LAYOUT, LOANS_LAYOUT):
        path = folder / "año 100%" / layout.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(xml_workbook({layout.sheet: report_grid(layout)}))
    (folder / DEPOSITS_LAYOUT.file_name).touch()
    (folder / "notes.txt").write_text("not a workbook")
    return folder


def test_full_run_is_idempotent(spark, workbook_folder, lake, warehouse):
    for _ in range(2):
        audit_df = runs.run_all(
            spark, str(workbook_folder), lake.root, lake.source, warehouse.schema
        )
        assert [tuple(row) for row in audit_df.collect()] == [
            ("tbl_bancos", 66, 0),
            ("tbl_periodo", 4, 0),
            ("tbl_colocaciones_depositos", 508, 0),
        ]
    for name, schema in STAR_SCHEMAS.items():
        assert warehouse.read(name).schema.simpleString() == schema.simpleString()
    (rejected,) = spark.read.parquet(
        lake.path(QUARANTINE, "refused_workbooks")
    ).collect()
    assert rejected.workbook.endswith("in box/RankingDepositos.XLS")
    assert rejected.status == "unreadable"


def test_extraction_fails_when_folder_has_no_workbooks(spark, lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        runs.run_extraction(spark, str(tmp_path), lake.root, lake.source)
    assert not Path(lake.root).exists()


def test_load_overwrites_tables_and_quarantines_rows_with_nulls(spark, lake, warehouse):
    write_delivery(lake, ALFA_LINE)
    runs.load_warehouse(lake, warehouse)
    write_delivery(lake, BETA_LINE, OVERFLOW_LINE)
    runs.load_warehouse(lake, warehouse)
    assert published_names(warehouse) == ["Beta"]
    assert warehouse.read(INSTITUTIONS).count() == 2
    assert lake.read(FUNCTIONAL, FACT, STAR_SCHEMAS[FACT]).count() == 2
    (rejected,) = lake.read(QUARANTINE, FACT, STAR_SCHEMAS[FACT]).collect()
    assert (rejected.banco, rejected.monto) == ("Gamma", None)


def test_strict_load_publishes_all_tables_or_none(lake, warehouse):
    write_delivery(lake, ALFA_LINE)
    assert all(
        row.published
        for row in runs.load_warehouse(lake, warehouse, strict=True).collect()
    )
    before = {name: to_multiset(warehouse.read(name)) for name in STAR_SCHEMAS}
    assert published_names(warehouse) == ["Alfa"]

    write_delivery(lake, BETA_LINE, OVERFLOW_LINE)
    checks = runs.load_warehouse(lake, warehouse, strict=True).collect()
    assert [(row.column_name, row.published) for row in checks if row.n_nulls] == [
        ("monto", False)
    ]
    assert {name: to_multiset(warehouse.read(name)) for name in STAR_SCHEMAS} == before


@pytest.mark.parametrize("strict", [False, True])
def test_misnamed_input_file_fails_load_before_overwriting_data(
    lake, warehouse, strict
):
    write_delivery(lake, ALFA_LINE)
    runs.load_warehouse(lake, warehouse)
    part_files = set(Path(lake.root).rglob("part-*"))
    input_path = Path(lake.zone_path(WORKLOAD), "depositos.csv")
    input_path.rename(input_path.with_name("Depositos.CSV"))
    with pytest.raises(FileNotFoundError, match="no file of depositos"):
        runs.load_warehouse(lake, warehouse, strict=strict)
    assert set(Path(lake.root).rglob("part-*")) == part_files
    assert published_names(warehouse) == ["Alfa"]

    runs.load_warehouse(lake, warehouse, strict=strict, allow_missing=True)
    assert published_names(warehouse) == []


def test_extraction_fails_when_product_has_no_valid_workbook(
    spark, workbook_folder, lake
):
    next(workbook_folder.rglob(LOANS_LAYOUT.file_name)).write_bytes(b"")
    with pytest.raises(FileNotFoundError, match="colocaciones"):
        runs.run_extraction(spark, str(workbook_folder), lake.root, lake.source)
    assert not Path(lake.zone_path(WORKLOAD)).exists()


@pytest.mark.parametrize("last", ["raise_error('disk full')", "NULL"])
def test_load_preserves_existing_rows_on_write_error_or_null_violation(
    spark, warehouse, last
):
    warehouse.create_tables()
    warehouse.load(PERIODS, spark.sql("SELECT 'earlier' AS periodo"))
    invalid_df = spark.range(100).select(
        F.expr(f"if(id < 99, 'later', {last})").alias("periodo")
    )
    with pytest.raises(
        Exception, match="disk full|tbl_periodo.periodo must not be null"
    ):
        warehouse.load(PERIODS, invalid_df)
    recovered = Warehouse(spark, f"{warehouse.schema}_anew", warehouse.location)
    recovered.create_tables()
    assert (
        to_multiset(warehouse.read(PERIODS))
        == to_multiset(recovered.read(PERIODS))
        == {("earlier",): 1}
    )

    warehouse.load(PERIODS, spark.sql("SELECT 'retried' AS periodo"))
    assert to_multiset(warehouse.read(PERIODS)) == {("retried",): 1}
    assert len(warehouse.superseded_folders(PERIODS)) == 1


def test_staging_failure_leaves_all_tables_unchanged(lake, warehouse):
    write_delivery(lake, ALFA_LINE)
    runs.load_warehouse(lake, warehouse)
    before = {name: to_multiset(warehouse.read(name)) for name in STAR_SCHEMAS}
    write_delivery(lake, BETA_LINE)
    star_tables = zones.build_functional_zone(
        lake, zones.build_curated_zone(lake, zones.build_landing_zone(lake))
    )
    invalid_tables = star_tables | {
        FACT: star_tables[FACT].withColumn("banco", F.lit(None))
    }
    with pytest.raises(Exception, match="banco must not be null"), warehouse.staged(
        invalid_tables
    ):
        pass
    assert {name: to_multiset(warehouse.read(name)) for name in STAR_SCHEMAS} == before
    assert len(
        files.glob(lake.spark, f"{warehouse.location}/*/load-*/_SUCCESS")
    ) == len(before)


def test_quarantine_write_failure_leaves_all_tables_unchanged(spark, lake, warehouse):
    class FailingQuarantineLake(Lake):
        def write(self, zone, dataset, df):
            if zone == QUARANTINE:
                raise OSError("disk full")
            return super().write(zone, dataset, df)

    write_delivery(lake, ALFA_LINE)
    runs.load_warehouse(lake, warehouse)
    write_delivery(lake, BETA_LINE, OVERFLOW_LINE)
    with pytest.raises(OSError, match="disk full"):
        runs.load_warehouse(
            FailingQuarantineLake(spark, lake.root, lake.source), warehouse
        )
    assert published_names(warehouse) == ["Alfa"]
    assert len(files.glob(spark, f"{warehouse.location}/*/load-*")) == len(STAR_SCHEMAS)


def test_read_parts_ignores_non_part_files(spark, lake):
    written_df = lake.write(FUNCTIONAL, PERIODS, spark.sql("SELECT 'only' AS periodo"))
    Path(lake.path(FUNCTIONAL, PERIODS), "notes.txt").write_text("not Parquet")
    assert to_multiset(lake.read_parts(FUNCTIONAL, PERIODS, written_df.schema)) == {
        ("only",): 1
    }


def test_resumed_run_skips_completed_outputs_and_new_run_rewrites_all(
    spark, lake, warehouse
):
    class FailingWarehouse(Warehouse):
        def switch(self, dataset, folder):
            if dataset == PERIODS:
                raise ConnectionError("catalog lost")
            super().switch(dataset, folder)

    def run_load(run_id: str, target: Warehouse) -> list:
        run_lake = Lake(spark, lake.root, lake.source, run_id)
        runs.load_warehouse(run_lake, target)
        return run_lake.written

    write_delivery(lake, ALFA_LINE, BETA_LINE)
    with pytest.raises(ConnectionError):
        run_load(
            "2024/06:a", FailingWarehouse(spark, warehouse.schema, warehouse.location)
        )
    completed_files = set(Path(lake.root).rglob("part-*"))

    assert run_load("2024/06:a", warehouse) == [(WAREHOUSE, PERIODS), (WAREHOUSE, FACT)]
    assert set(Path(lake.root).rglob("part-*")) == completed_files
    assert published_names(warehouse) == ["Alfa", "Beta"]

    run_load("2024/06:b", warehouse)
    assert not set(Path(lake.root).rglob("part-*")) & completed_files


def test_create_tables_recovers_existing_data_after_catalog_loss(spark, lake, tmp_path):
    location = tmp_path / "the warehouse"
    write_delivery(lake, ALFA_LINE)
    runs.load_warehouse(lake, Warehouse(spark, "forgotten", str(location)))
    assert list(location.glob("tbl_bancos/*/part-*"))
    recovered = Warehouse(spark, "found_again", str(location))
    recovered.create_tables()
    assert published_names(recovered) == ["Alfa"]


def test_cli_extract_load_and_sql_commands(workbook_folder, lake, warehouse, capsys):
    lake_args = ["--lake", lake.root, "--source", lake.source]
    assert cli.main(["extract", "--workbooks", str(workbook_folder), *lake_args]) == 0
    write_delivery(lake, OVERFLOW_LINE)
    assert cli.main(["load", *lake_args, "--schema", warehouse.schema, "--strict"]) == 1
    capsys.readouterr()
    assert (
        cli.main(["sql", *lake_args, "SELECT count(BANCO) AS n FROM TB_Depositos"]) == 0
    )
    assert "|245|" in capsys.readouterr().out


def test_cli_watch_ingests_each_workbook_once(spark, workbook_folder, tmp_path):
    for _ in range(2):
        cli.main(
            [
                "watch",
                "--workbooks",
                str(workbook_folder),
                "--into",
                str(tmp_path / "live"),
            ]
        )
    assert spark.read.parquet(str(tmp_path / "live" / "rows")).count() == 244 + 264


def test_watcher_ingests_exactly_once_after_failure_and_rejects_empty_files(
    spark, workbook_folder, tmp_path, monkeypatch
):
    def poll() -> FolderWatch:
        watcher = FolderWatch(spark, str(tmp_path / "live"), str(workbook_folder))
        watcher.poll()
        return watcher

    monkeypatch.setattr(files, "touch", make_flaky_touch(files.touch, "rows/piece=0_"))
    with pytest.raises(OSError):
        poll()
    late_file = workbook_folder / "_late" / DEPOSITS_LAYOUT.file_name
    late_file.parent.mkdir()
    late_file.write_bytes(xml_workbook({"9648": report_grid(DEPOSITS_LAYOUT)}))
    watcher = poll()
    assert watcher.read().count() == 244 + 264 + 244
    empty_file = str(workbook_folder / DEPOSITS_LAYOUT.file_name)
    assert to_multiset(watcher.refused.read().select("workbook", "status")) == {
        (empty_file, "unreadable"): 1
    }


def test_cli_packs_deliveries_for_named_query(spark, lake, tmp_path, capsys):
    query_name = "quarantine_malformed_lines"
    assert cli.main(["list"]) == 0
    assert query_name in capsys.readouterr().out

    write_delivery(lake, ALFA_LINE, "Beta|1.0")
    table = str(tmp_path / "workload_lines.parquet")
    output = str(tmp_path / "faults")
    assert (
        cli.main(
            ["pack", "workload_lines", lake.zone_path(WORKLOAD), "--output", table]
        )
        == 0
    )
    assert (
        cli.main(["query", query_name, "--tables", str(tmp_path), "--output", output])
        == 0
    )
    malformed_df = spark.read.parquet(output).drop("file_path")
    assert list(to_multiset(malformed_df)) == [(2, "too_few_fields", "Beta|1.0")]
