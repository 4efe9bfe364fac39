"""Naive Python reference for workbook decoding and reshaping, used to verify the Spark jobs."""

from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

FORMS = {
    "RankingDepositos.XLS": ("depositos", "9648", 83),
    "RankingColocaciones.XLS": ("colocaciones", "9649", 88),
}


def _build_grid(sheet) -> list[list[str]]:
    cells, row_no = {}, 0
    for row in sheet.getElementsByTagName("Row"):
        row_no = int(row.getAttribute("ss:Index") or row_no + 1)
        col_no = 0
        for cell in row.getElementsByTagName("Cell"):
            col_no = int(cell.getAttribute("ss:Index") or col_no + 1)
            text = "".join(node.data for node in cell.firstChild.childNodes)
            is_number = cell.firstChild.getAttribute("ss:Type") == "Number"
            cells[row_no, col_no] = str(float(text)) if is_number else text
    height, width = (
        max((position[axis] for position in cells), default=0) for axis in (0, 1)
    )
    return [
        [cells.get((r + 1, c + 1), "") for c in range(width)] for r in range(height)
    ]


def workbooks(tables_dir: str):
    """Yield each workbook's path, arrival time and sheets by name (None if it is unreadable)."""
    for file in pq.read_table(f"{tables_dir}/workbook_files.parquet").to_pylist():
        try:
            document = minidom.parseString(file["content"].decode("cp1252"))
        except (UnicodeDecodeError, ExpatError):
            yield file["workbook"], file["received_at"], None
            continue
        elements = reversed(document.getElementsByTagName("Worksheet"))
        sheets = {
            sheet.getAttribute("ss:Name"): _build_grid(sheet) for sheet in elements
        }
        yield file["workbook"], file["received_at"], sheets


def sheet_rows(tables_dir: str) -> list[tuple]:
    return [
        (path, sheet_name, row_idx, tuple(cells))
        for path, _, sheets in workbooks(tables_dir)
        for sheet_name, grid in (sheets or {}).items()
        for row_idx, cells in enumerate(grid)
    ]


def status(path: str, sheets: dict | None) -> tuple:
    form = FORMS.get(path.rsplit("/", 1)[-1])
    if form is None or sheets is None:
        return "unreadable" if form else "unknown_report", None, None
    _, sheet_name, expected_rows = form
    if sheet_name not in sheets:
        return "missing_sheet", None, None
    shape = len(sheets[sheet_name]), max(map(len, sheets[sheet_name]), default=0)
    checks = {"too_narrow": shape[1] < 14, "too_short": shape[0] < 79}
    checks["cut_short"] = shape[0] < expected_rows
    return next((reason for reason, failed in checks.items() if failed), "ok"), *shape


def sections(expected_rows: int) -> list[tuple[int, int]]:
    """Return each section's title row index and exclusive end row index."""
    return [(6, 21), (23, 26), (28, 30), (32, 36), (38, 76), (78, expected_rows)]


def balance_cell_addresses(tables_dir: str) -> list[str]:
    """Return the A1-style address of the balance cell for each row of :func:`long_rows`."""
    return [
        f"{col_letter}{row + 1}"
        for path, _, sheets in workbooks(tables_dir)
        if (validation := status(path, sheets))[0] in ("ok", "cut_short")
        for title_row, end_row in sections(FORMS[path.rsplit("/", 1)[-1]][2])
        for col_letter in "CFIL"
        for row in range(title_row + 1, min(end_row, validation[1]))
    ]


def find_duplicate_workbooks(tables_dir: str) -> list[tuple]:
    first_seen, duplicates = {}, []
    for path, received_at, sheets in sorted(
        workbooks(tables_dir), key=lambda file: (file[1], file[0])
    ):
        product, sheet_name, _ = FORMS.get(path.rsplit("/", 1)[-1], [None] * 3)
        grid = (sheets or {}).get(sheet_name, [])
        cells = [
            (r, c, text)
            for r, row in enumerate(grid)
            for c, text in enumerate(row)
            if text
        ]
        original = first_seen.setdefault((product, *cells), (path, received_at))
        if cells and original[0] != path:
            duplicates.append((path, product, received_at, *original))
    return duplicates


def long_rows(tables_dir: str) -> list[tuple]:
    """Return long-format rows: workbook, row number, arrival time, product, six report columns."""
    result = []
    for path, received_at, sheets in workbooks(tables_dir):
        if status(path, sheets)[0] not in ("ok", "cut_short"):
            continue
        product, sheet_name, expected_rows = FORMS[path.rsplit("/", 1)[-1]]
        grid = sheets[sheet_name]
        report_rows = [
            (row[1], *row[col : col + 3], grid[4][col], grid[title_row][1])
            for title_row, end_row in sections(expected_rows)
            for col in (2, 5, 8, 11)
            for row in grid[title_row + 1 : end_row]
        ]
        result += [
            (path, row_no, received_at, product, *row)
            for row_no, row in enumerate(report_rows)
        ]
    return result
