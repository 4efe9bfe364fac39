"""Tests for pipe-delimited text I/O. The malformed lines are synthetic test data."""

from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from reportlake.operators.figures import get_latest_figures
from reportlake.plans.inspection import export_wide
from reportlake.plans.runs import run_lake
from reportlake.plans.zones import build_landing_zone, restore_workload
from reportlake.quality.lines import find_malformed_lines
from reportlake.schemas import PRODUCTS, REPORT_SCHEMA
from reportlake.sources import delimited
from reportlake.sources.tables import TABLE_SCHEMAS, literal_table
from reportlake.storage.lake import LANDING, WORKLOAD, Lake
from reportlake.streaming.ingest import start_zone_streams
from tests.support import (
    NOON,
    to_multiset,
    make_landed_df,
    landed_row,
    session_settings,
)


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for size in range(max_length + 1)
        for chars in product(alphabet, repeat=size)
    ]


def split(line: str) -> tuple[list[str], str] | None:
    """Return a line's fields and final parser state, or None if text follows a closing quote."""
    fields, state = [""], "start"
    for char in line:
        if char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == "|" and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "plain"
    return fields, state


def make_lines_df(spark, lines: list[str]):
    rows = [
        ("depositos.csv", line_no, NOON, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    return literal_table(spark, rows, TABLE_SCHEMAS["workload_lines"]).repartition(4)


def test_round_trip_preserves_text_and_reads_empty_strings_as_null(spark, tmp_path):
    values = [
        *enumerate_strings('a"| \\\r\n#\0', 3),
        "Ñandú “€”",
        "\t",
        "\ufeff",
        "\u2028",
        None,
    ]
    rows = [(value, "1", "", None, "x", value) for value in values]
    delimited.write_report(spark.createDataFrame(rows, REPORT_SCHEMA), str(tmp_path))
    expected = Counter(tuple(value or None for value in row) for row in rows)
    assert (
        to_multiset(delimited.read_delimited(spark, str(tmp_path), REPORT_SCHEMA))
        == expected
    )


def test_short_lines_parse_identically_from_table_and_files(spark, tmp_path):
    lines = [
        line
        for line in enumerate_strings('a"| \t', 6)
        if line.strip(" ") and split(line)
    ]
    expected = Counter(
        tuple(field or None for field in [*split(line)[0], *[""] * 6][:6])
        for line in lines
    )
    lines_df = make_lines_df(spark, lines)
    assert to_multiset(delimited.parse_lines(lines_df, "depositos")) == expected
    delimited.write_lines(lines_df, str(tmp_path), "depositos")
    assert (
        to_multiset(delimited.read_deliveries(spark, str(tmp_path), "depositos"))
        == expected
    )


def test_flags_unclosed_quotes_and_wrong_field_counts(spark):
    lines = [
        f"|||{text}" for text in enumerate_strings('a"|', 6) if split(f"|||{text}")
    ]
    expected = {}
    for line in lines:
        fields, state = split(line)
        if state == "quoted":
            expected[line] = "open_quote"
        elif len(fields) != 6:
            expected[line] = "too_few_fields" if len(fields) < 6 else "too_many_fields"
    malformed_df = find_malformed_lines(make_lines_df(spark, lines))
    assert dict(malformed_df.select("line", "reason").collect()) == expected


def test_reads_deliveries_recursively_and_maps_columns_by_position(spark, tmp_path):
    files = {
        "depositos.csv": "any|header\r\nAlfa|1\r\n\r\nBeta|1|2|3|4|5|6\r\n",
        "sender one/2022t1/depositos.csv": 'h\n"Dos\nLíneas"|1\n',
        "sender one/2022t1/colocaciones.csv": "h\nOther product\n",
        "sender one/depositos.csv.bak": "h\nNo delivery\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    assert set(
        to_multiset(delimited.read_deliveries(spark, str(tmp_path), "depositos"))
    ) == {
        ("Alfa", "1", None, None, None, None),
        ("Beta", "1", "2", "3", "4", "5"),
        ("Dos", None, None, None, None, None),
        ('Líneas"', "1", None, None, None, None),
    }


@pytest.mark.parametrize(
    "whole_file_bytes", [1 << 20, 0], ids=["in one piece", "in splits"]
)
def test_malformed_file_yields_same_rows_on_every_ingestion_path(
    spark, lake, warehouse, monkeypatch, whole_file_bytes
):
    lines = [
        "",
        "first|1",
        "\t",
        "  ",
        '"open|2',
        "a|b|c|d|e|f" + "|x" * 25_000,
        "last",
    ]
    rows = [("first", "1"), ("\t",), ("open|2",), tuple("abcdef"), ("last",)]
    expected = Counter((*row, *[None] * 6)[:6] for row in rows)
    workload_dir = Path(lake.zone_path(WORKLOAD))
    workload_dir.mkdir(parents=True)
    for name in PRODUCTS:
        (workload_dir / f"{name}.csv").write_text("\n".join(lines))

    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", whole_file_bytes)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        run_lake(spark, lake.root, lake.source, warehouse.schema)
    assert to_multiset(lake.read(LANDING, "depositos", REPORT_SCHEMA)) == expected

    archived_df = delimited.read_lines(spark, str(workload_dir))
    restored_lake = Lake.scratch(spark)
    restore_workload(archived_df, restored_lake)
    assert to_multiset(build_landing_zone(restored_lake)["depositos"]) == expected
    assert to_multiset(delimited.parse_lines(archived_df, "depositos")) == expected

    streaming_lake = Lake.scratch(spark)
    streams = {
        "depositos": delimited.stream_deliveries(spark, str(workload_dir), "depositos")
    }
    for query in start_zone_streams(streams, streaming_lake):
        query.awaitTermination()
    assert (
        to_multiset(streaming_lake.read(LANDING, "depositos", REPORT_SCHEMA))
        == expected
    )


def test_output_files_respect_row_limit_and_include_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 7)
    lines_df = make_lines_df(spark, [f"name {i}" for i in range(100)])
    parsed_df = delimited.parse_lines(lines_df, "depositos")
    delimited.write_lines(lines_df, str(tmp_path), "depositos")
    delimited.write_report(parsed_df, str(tmp_path / "report"))
    assert (
        max(len(part.read_text().splitlines()) for part in tmp_path.rglob("part-*"))
        == 1 + 7
    )
    assert to_multiset(
        delimited.read_deliveries(spark, str(tmp_path), "depositos")
    ) == to_multiset(parsed_df)
    reloaded_df = delimited.read_delimited(
        spark, str(tmp_path / "report"), REPORT_SCHEMA
    )
    assert to_multiset(reloaded_df) == to_multiset(parsed_df)


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(1, 500)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = to_multiset(
            delimited.read_lines(spark, str(tmp_path)).select("line_no", "line")
        )
    assert actual == dict.fromkeys(enumerate(lines), 2)


def test_export_overwrites_all_existing_partitions(spark, lake):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for period in ("31/12/2021", "31/03/2022"):
            figures_df = get_latest_figures(
                make_landed_df(spark, [landed_row(periodo=period)])
            )
            export_wide(figures_df, lake)
    (part,) = Path(lake.root).rglob("part-*")
    assert part.parent.parts[-2:] == ("tipoproducto=colocaciones", "period_year=2022")
    header, line = part.read_text().splitlines()
    assert header.startswith("market_id|banco|monto_q1|ranking_q1|monto_q2")
    assert line == "1|Alfa|100.00|1.00||||||"
