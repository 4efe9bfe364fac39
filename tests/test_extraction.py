"""Test workbook extraction to long format against a Python reference and with per-file checks."""

import csv
from collections import Counter
from pathlib import Path

import pytest

from reportlake.execution import BATCH_BYTES_SETTING
from reportlake.layouts import DEPOSITS_LAYOUT, LOANS_LAYOUT, Layout, Section
from reportlake.plans import duckdb_sql, extraction, queries, steps
from reportlake.plans.zones import read_workload
from reportlake.quality.queries import duplicate_workbooks, validate_workbooks
from reportlake.sources.tables import TABLE_SCHEMAS, literal_table, read_table
from reportlake.sources.workbooks import decode_workbooks
from reportlake.storage.lake import QUARANTINE, WORKLOAD
from reportlake.streaming.queries import stream_workbook_extraction
from tests import plain_python
from tests.support import (
    NOON,
    as_sheet_rows,
    assert_matches_sql,
    to_multiset,
    make_large_workbooks,
    make_batch_size_guard,
    report_grid,
    run_sql,
    session_settings,
    write_tables,
    xml_workbook,
)


@pytest.fixture(params=["small_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def as_text(rows: list[tuple]) -> list[tuple]:
    return [tuple(value or None for value in row[3:]) for row in rows]


def make_workbooks_df(spark, contents: dict[str, bytes]):
    rows = [(path, NOON, content) for path, content in contents.items()]
    return literal_table(spark, rows, TABLE_SCHEMAS["workbook_files"])


def test_sheet_rows_and_cells_match_reference(spark, tables):
    rows = plain_python.sheet_rows(tables)
    cells = [
        (*row[:3], col_idx, text)
        for row in rows
        for col_idx, text in enumerate(row[3])
        if text
    ]
    assert to_multiset(queries.scan_workbooks(spark, tables)) == Counter(rows)
    assert to_multiset(steps.cells_to_text(spark, tables)) == Counter(cells)


def test_workbook_status_matches_reference(spark, tables):
    workbooks = plain_python.workbooks(tables)
    expected = Counter(
        (path, *plain_python.status(path, sheets)) for path, _, sheets in workbooks
    )
    assert to_multiset(validate_workbooks(spark, tables)) == expected


def test_workload_text_matches_reference(spark, tables):
    expected = Counter(as_text(plain_python.long_rows(tables)))
    assert to_multiset(queries.zone_workload(spark, tables)) == expected


def test_streaming_extraction_matches_reference(spark, tables):
    assert to_multiset(stream_workbook_extraction(spark, tables)) == Counter(
        plain_python.long_rows(tables)
    )


def test_fact_table_published_from_workbooks_matches_reference(spark, tables, tmp_path):
    landed_rows = {"colocaciones": [], "depositos": []}
    for product, *fields in as_text(plain_python.long_rows(tables)):
        landed_rows[product].append((0, 0, 0, NOON, *fields))
    fact_df = queries.workbooks_to_warehouse(spark, tables)
    assert_matches_sql(
        fact_df, duckdb_sql.PUBLISHED_FACT, write_tables(tmp_path, **landed_rows)
    )


def test_lineage_records_source_cell_and_outcome_for_every_row(spark, tables, tmp_path):
    rows = plain_python.long_rows(tables)
    landed_rows = {"colocaciones": [], "depositos": []}
    for row_no, (product, *fields) in enumerate(as_text(rows)):
        landed_rows[product].append((0, row_no, 0, NOON, *fields))
    tables_dir = write_tables(tmp_path, **landed_rows)
    fact_table = run_sql(
        f"{duckdb_sql.FACT_WITH_DUPLICATES} ORDER BY row_no", tables_dir
    )
    lineage_rows = [
        (row[2], row[0], int(cell[1:]), cell, tuple(fact.values()))
        for row, cell, fact in zip(
            rows, plain_python.balance_cell_addresses(tables), fact_table.to_pylist()
        )
    ]
    expected, seen = Counter(), set()
    for received_at, workbook, _, cell, fact in sorted(lineage_rows):
        outcome = (
            "rejected" if None in fact else "merged" if fact in seen else "published"
        )
        expected[workbook, cell, received_at, *fact, outcome] += 1
        seen.add(fact)
    assert to_multiset(queries.trace_fact_lineage(spark, tables)) == expected


def test_duplicate_workbooks_match_reference(spark, tables):
    expected = Counter(plain_python.find_duplicate_workbooks(tables))
    assert to_multiset(duplicate_workbooks(spark, tables)) == expected


def test_cell_at_extreme_index_causes_no_data_loss(spark, lake):
    def make_sparse_workbook_df(sheets: dict, row: int, col: int):
        cell_xml = f'<Cell ss:Index="{col}"><Data ss:Type="String">far</Data></Cell>'
        row_xml = f'<Row ss:Index="{row}">{cell_xml}</Row></Table>'.encode()
        content = xml_workbook(sheets).replace(b"</Table>", row_xml)
        return make_workbooks_df(spark, {DEPOSITS_LAYOUT.file_name: content})

    wide_df = decode_workbooks(
        make_sparse_workbook_df({"s": [["near"]]}, 2, 20_000)
    ).orderBy("row_idx")
    blanks = [""] * 19_999
    assert [row.cells for row in wide_df.collect()] == [
        ["near", *blanks],
        [*blanks, "far"],
    ]
    tall_df = decode_workbooks(make_sparse_workbook_df({"s": [["near"]]}, 1_100_000, 1))
    assert tall_df.select("row_idx").distinct().count() == tall_df.count() == 1_100_000
    assert tall_df.filter("cells[0] = 'far'").first().row_idx == 1_099_999

    oversized_df = make_sparse_workbook_df(
        {"9648": report_grid(DEPOSITS_LAYOUT)}, 2_000_000_000, 100_000_000
    )
    extraction.extract_workbooks(oversized_df, lake, [DEPOSITS_LAYOUT])
    assert read_workload(lake, "depositos").count() == 244


def test_status_changes_exactly_at_layout_boundaries(spark):
    grids = {
        length: report_grid(DEPOSITS_LAYOUT, length) for length in (0, 78, 79, 82, 83)
    }
    grids["narrow"] = [row[:13] for row in grids[83]]
    contents = {
        f"{key}/RankingDepositos.XLS": xml_workbook({"9648": grids[key]})
        for key in grids
    }
    status_df = extraction.inspect_workbooks(make_workbooks_df(spark, contents))
    assert set(to_multiset(status_df.select("status", "n_rows", "n_cols"))) == {
        ("too_narrow", 0, 0),
        ("too_narrow", 83, 13),
        ("too_short", 78, 14),
        ("cut_short", 79, 14),
        ("cut_short", 82, 14),
        ("ok", 83, 14),
    }


def test_reports_rejected_and_unreadable_workbooks(spark, awkward_tables, lake):
    workbooks_df = read_table(spark, awkward_tables, "workbook_files")
    rejected_df = extraction.extract_workbooks(workbooks_df, lake)
    assert dict(rejected_df.select("workbook", "status").collect()) == {
        "cut/RankingDepositos.XLS": "unreadable",
        "empty/RankingDepositos.XLS": "unreadable",
        "swapped/RankingColocaciones.XLS": "missing_sheet",
        "a/rankingdepositos.xls": "unknown_report",
    }
    notes_df = extraction.scan_sheets(workbooks_df, lake, ["Notas"])
    assert {row.sheet for row in notes_df.collect()} == {"Notas"}
    unreadable_df = spark.read.parquet(
        lake.path(QUARANTINE, extraction.UNREADABLE_WORKBOOKS)
    )
    assert {row.workbook.split("/")[0] for row in unreadable_df.collect()} == {
        "cut",
        "empty",
    }


def test_text_output_has_header_preserves_row_order_and_is_overwritten(spark, lake):
    sheet_rows = [
        row
        for length in (92, 85, 78)
        for row in as_sheet_rows(
            f"w{length}", "9649", report_grid(LOANS_LAYOUT, length)
        )
    ]
    sheet_rows_df = literal_table(
        spark, sheet_rows, TABLE_SCHEMAS["sheet_rows"]
    ).repartition(5)
    for _ in range(2):
        long_df = extraction.extract_report(sheet_rows_df, LOANS_LAYOUT, lake)

    reports = {"w92": [], "w85": []}
    for row in sorted(long_df.collect()):
        assert row.row_no == len(reports[row.workbook])
        reports[row.workbook].append(list(row[2:]))
    assert [len(report) for report in reports.values()] == [264, 252]
    assert reports["w92"][14] == [
        "Bank 7",
        "705.0",
        "706.0",
        "707.0",
        "44592.0",
        "TYPE 0",
    ]

    written_rows = []
    for part in Path(lake.path(WORKLOAD, "colocaciones")).glob("part-*"):
        header, *lines = part.read_text("utf-8").splitlines()
        assert (
            header == "BANCO|CARTERA|% DE PARTICIP.|LUGAR RANKING|Periodo|Tipo Entidad"
        )
        written_rows += csv.reader(lines, delimiter="|")
    assert written_rows in (
        reports["w92"] + reports["w85"],
        reports["w85"] + reports["w92"],
    )
    rejected_df = spark.read.parquet(
        lake.path(QUARANTINE, "refused_sheets_colocaciones")
    )
    assert to_multiset(rejected_df) == {
        ("w78", "9649", "missing_label_or_title_row"): 1
    }


def test_supports_custom_report_layout(spark, lake):
    layout = Layout(
        "depositos", "Mini.XLS", "m", (Section(1, 1),), skip_rows=0, label_cols=(3,)
    )
    grid = [["", "", "", "Q1"], ["", "CAJAS"], ["", "Alfa", "", 5.0, 100.0, 1.0]]
    workbooks_df = make_workbooks_df(spark, {"a/Mini.XLS": xml_workbook({"m": grid})})
    extraction.extract_workbooks(workbooks_df, lake, [layout])
    assert list(to_multiset(read_workload(lake, "depositos"))) == [
        ("Alfa", "5.0", "100.0", "1.0", "Q1", "CAJAS")
    ]


def test_supports_custom_file_decoder(spark):
    def decode_words(content: bytes):
        return [
            ("words", [(i, i, word) for i, word in enumerate(content.decode().split())])
        ]

    decoded_df = decode_workbooks(
        make_workbooks_df(spark, {"w": b"a b"}), decoder=decode_words
    )
    assert [row.cells for row in decoded_df.orderBy("row_idx").collect()] == [
        ["a", ""],
        ["", "b"],
    ]


def test_limits_decoded_workbooks_held_in_memory(spark):
    class InstanceCountingStr(str):
        alive = 0

        def __del__(self):
            InstanceCountingStr.alive -= 1

    def decoder(content: bytes) -> list:
        InstanceCountingStr.alive += 1
        return [
            (
                "s",
                [
                    (0, 0, InstanceCountingStr(InstanceCountingStr.alive)),
                    (0, 1, content.decode().strip()),
                ],
            )
        ]

    # The synthetic 100 KB files share a path so that a single task processes all of them.
    content_expr = "binary(rpad(string(id), 100000)) AS content"
    files_df = spark.range(150).selectExpr("id", "'path' AS workbook", content_expr)
    rows = decode_workbooks(files_df, decoder=decoder).collect()
    assert sorted((row.id, row.cells[1]) for row in rows) == [
        (i, str(i)) for i in range(150)
    ]
    assert max(int(row.cells[0]) for row in rows) < 25


@pytest.fixture
def bulky_tables(spark, tmp_path, monkeypatch) -> tuple[str, int]:
    """Return the tables path and workbook count, and fail any worker batch larger than 4 MB."""
    spark.conf.unset(BATCH_BYTES_SETTING)
    batch_size_guard = make_batch_size_guard(4 << 20)
    monkeypatch.setattr(
        "reportlake.sources.workbooks.in_small_arrays", batch_size_guard
    )
    files = make_large_workbooks(spark, DEPOSITS_LAYOUT)
    return write_tables(tmp_path, workbook_files=files), len(files)


@pytest.mark.parametrize("query", [queries.zone_workload, stream_workbook_extraction])
def test_extraction_limits_worker_batch_size(spark, bulky_tables, query):
    tables_dir, n_files = bulky_tables
    assert query(spark, tables_dir).count() == 244 * n_files


def test_preserves_session_batch_size_limit(spark):
    with session_settings(spark, {BATCH_BYTES_SETTING: "512k"}):
        configured_limit = spark.conf.get(BATCH_BYTES_SETTING)
        decode_workbooks(make_workbooks_df(spark, {"w": b""}))
        assert spark.conf.get(BATCH_BYTES_SETTING) == configured_limit


def test_validation_limits_worker_batch_size(spark, bulky_tables):
    tables_dir, n_files = bulky_tables
    assert to_multiset(validate_workbooks(spark, tables_dir).drop("workbook")) == {
        ("ok", 92, 14): n_files
    }


def test_scan_limits_worker_batch_size(spark, bulky_tables):
    tables_dir, n_files = bulky_tables
    sheet_rows_df = queries.scan_workbooks(spark, tables_dir)
    assert to_multiset(sheet_rows_df.select("row_idx")) == {
        (i,): n_files for i in range(92)
    }
