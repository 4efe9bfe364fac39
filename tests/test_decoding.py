"""Tests for decoding individual workbooks. All files, including corrupt ones, are synthetic."""

from struct import pack

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reportlake.sources.decoding import decode_any, read_workbook
from tests.support import workbook_xml, xml_workbook


def to_grid(sheet: dict) -> list[list[str]]:
    """Expand a decoded sheet into rows, each ending at its last non-empty cell."""
    rows = [[] for _ in range(sheet["n_rows"])]
    for row in sheet["rows"]:
        for run in row["runs"]:
            rows[row["row_idx"]] += [""] * run["gap"] + run["cells"]
    return rows


def decode_to_grids(content: bytes, sheet_names=None) -> dict | None:
    result = read_workbook(content, sheet_names, decode_any)
    return (
        None
        if result["problem"]
        else {sheet["sheet"]: to_grid(sheet) for sheet in result["sheets"]}
    )


def sheet_xml(rows: str, name: str = "s") -> str:
    return f'<Worksheet ss:Name="{name}"><Table>{rows}</Table></Worksheet>'


def text_cell(text: str, attributes: str = "") -> str:
    return f'<Cell {attributes}><Data ss:Type="String">{text}</Data></Cell>'


@pytest.mark.parametrize(
    ("written", "text"),
    [
        ("1", "1.0"),
        ("0.92010000000000003", "0.9201"),
        ("12345678", "12345678.0"),
        ("0.00005", "5e-05"),
        ("15000000000000000", "1.5e+16"),
        ("n/d", "n/d"),
    ],
)
def test_numbers_decode_to_shortest_float_repr(written, text):
    row = f'<Row><Cell><Data ss:Type="Number">{written}</Data></Cell></Row>'
    assert decode_to_grids(workbook_xml(sheet_xml(row))) == {"s": [[text]]}


def test_rows_and_cells_use_explicit_index_or_next_position():
    cells = text_cell("a", 'ss:Index="2" ss:MergeAcross="1"')
    cells += text_cell(" b&amp;&#10;") + "<Cell/>"
    rows = (
        f'<Row ss:Index="2">{cells}</Row><Row>{text_cell("c")}</Row><Row ss:Index="9"/>'
    )
    content = workbook_xml(sheet_xml(rows))
    assert decode_to_grids(content) == {"s": [[], ["", "a", "", " b&\n"], ["c"]]}
    assert read_workbook(content, None, decode_any)["sheets"][0]["n_cols"] == 5


@pytest.mark.parametrize(
    "declared", ["utf-8", "UTF-16", "shift_jis", "no-such-encoding"]
)
def test_text_decodes_as_windows_1252_regardless_of_declared_encoding(declared):
    body = sheet_xml(f"<Row>{text_cell('“Ñ” €')}</Row>")
    content = workbook_xml(body, f'<?xml version="1.0" encoding="{declared}"?>')
    assert decode_to_grids(content) == {"s": [["“Ñ” €"]]}


def test_selects_sheets_by_name_and_keeps_first_duplicate():
    first, second = (f"<Row>{text_cell(text)}</Row>" for text in ("first", "second"))
    content = workbook_xml(
        sheet_xml(first) + sheet_xml("", "other") + sheet_xml(second)
    )
    assert decode_to_grids(content) == {"s": [["first"]], "other": []}
    assert decode_to_grids(content, ["other", "absent"]) == {"other": []}


@pytest.mark.parametrize(
    "content",
    [
        b"",
        xml_workbook({"s": [["a"]]})[:-3],
        xml_workbook({"s": [["~"]]}).replace(b"~", b"\x81"),
        workbook_xml(sheet_xml(f'<Row ss:Index="3000000000">{text_cell("a")}</Row>')),
        workbook_xml(sheet_xml(f'<Row ss:Index="x">{text_cell("a")}</Row>')),
    ],
    ids=["empty", "cut off", "undecodable", "no such row", "bad index"],
)
def test_corrupt_file_is_reported_without_raising(content):
    assert decode_to_grids(content) is None


def record(record_type: int, data: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(data)) + data


def cell_record(record_type: int, row: int, col: int, data: bytes) -> bytes:
    return record(record_type, pack("<HHH", row, col, 0) + data)


def binary_workbook(
    version: int, sheet_name: bytes, cells: bytes, global_records: bytes = b""
) -> bytes:
    """Build an OLE2 compound file whose workbook stream is in reverse-ordered 64-byte mini sectors."""

    def build_substream(body: bytes) -> bytes:
        return record(0x809, pack("<HH", version, 0)) + body + record(0x0A)

    def build_globals(sheet_offset: int) -> bytes:
        return build_substream(
            record(0x85, pack("<IH", sheet_offset, 0) + sheet_name) + global_records
        )

    def pack_sector_ids(*sector_ids: int, count: int = 128) -> bytes:
        return pack(f"<{count}i", *sector_ids, *[-1] * (count - len(sector_ids)))

    def pack_dir_entry(name: str, start_sector: int, size: int) -> bytes:
        return pack(
            "<64sH50xiQ",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            start_sector,
            size,
        )

    stream = build_globals(len(build_globals(0))) + build_substream(cells)
    sectors = [
        stream[offset : offset + 64].ljust(64, b"\0") for offset in range(0, 512, 64)
    ]
    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack(
        "<22xH16x7i", 9, 1, 0, 4096, 2, 1, -2, 0
    )
    directory = pack_dir_entry("Root Entry", 3, 512) + pack_dir_entry(
        "Book", 7, len(stream)
    )
    return b"".join(
        [
            header + pack_sector_ids(0, count=109),
            pack_sector_ids(-3, -2, -2, -2),
            directory.ljust(512, b"\0"),
            pack_sector_ids(-2, *range(7)),
            *reversed(sectors),
        ]
    )


def unicode_workbook() -> bytes:
    rich_text = pack("<HBH", 2, 8, 1) + b"a\xf1" + bytes(4)
    split_string = pack("<HB", 4, 0) + b"ab"
    shared_strings = record(0xFC, pack("<II", 2, 2) + rich_text + split_string)
    shared_strings += record(0x3C, b"\x01" + "“c".encode("utf-16-le"))
    rk_values = [7 << 2 | 2, -1234 << 2 | 3, 0x3FF80000]
    chart = (
        record(0x809, bytes(4)) + cell_record(0x203, 0, 0, pack("<d", 9)) + record(0x0A)
    )
    cells = [
        cell_record(0xFD, 0, 0, pack("<I", 0)),
        cell_record(0xFD, 0, 2, pack("<I", 1)),
        cell_record(0x203, 1, 0, pack("<d", 44561)),
        record(
            0xBD,
            pack("<HH", 1, 1)
            + b"".join(pack("<Hi", 0, rk) for rk in rk_values)
            + b"\3\0",
        ),
        cell_record(0x27E, 1, 4, pack("<i", 1 << 2 | 2)),
        cell_record(0x06, 3, 0, pack("<d", 0.25)),
        cell_record(0x06, 3, 1, bytes(6) + b"\xff\xff") + record(0x207, b"\2\0\0ok"),
        cell_record(0x205, 3, 2, b"\1\0"),
        record(0xBE, pack("<5H", 3, 3, 0, 0, 4)),
        chart,
    ]
    return binary_workbook(0x600, b"\4\09648", b"".join(cells), shared_strings)


def test_binary_workbook_decodes_to_same_row_format_as_xml():
    assert decode_to_grids(unicode_workbook()) == {
        "9648": [
            ["añ", "", "ab“c"],
            ["44561.0", "7.0", "-12.34", "1.5", "1.0"],
            [],
            ["0.25", "ok", "1"],
        ]
    }


def test_biff5_text_decodes_as_windows_1252():
    text = "“Ñ” €".encode("cp1252")
    cyrillic_code_page = record(0x42, pack("<H", 1251))
    cells = cell_record(0x204, 0, 1, pack("<H", len(text)) + text)
    assert decode_to_grids(
        binary_workbook(0x500, b"\1s", cells, cyrillic_code_page)
    ) == {"s": [["", "“Ñ” €"]]}


def test_encrypted_workbook_is_unreadable():
    assert (
        decode_to_grids(binary_workbook(0x600, b"\1\0s", b"", record(0x2F, bytes(6))))
        is None
    )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(8, 2559), st.integers(0, 255)), st.integers(8, 4000))
def test_corrupt_binary_workbook_never_raises(changes, length):
    content = bytearray(unicode_workbook())
    for offset, value in changes.items():
        content[offset] = value
    result = read_workbook(bytes(content[:length]), None, decode_any)
    assert not (result["problem"] and result["sheets"])
