"""Decode a workbook's bytes into its non-empty cells as strings. Runs on executors."""

import struct
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator
from itertools import pairwise
from xml.etree.ElementTree import ParseError

import pyarrow as pa
import pyarrow.compute as pc

from reportlake.sources import spreadsheet_binary, spreadsheet_xml

Cell = tuple[int, int, str | float]
Decoder = Callable[[bytes], Iterable[tuple[str, Iterable[Cell]]]]

# Source files are Windows-1252, regardless of the encoding they declare.
ENCODING = "cp1252"

# Spark limits on sheet size: the row index is a 32-bit integer and a row's cells are one array.
_STORABLE_ROWS = 2**31 - 1
_STORABLE_COLUMNS = 2**27

_CHUNK_BYTES = 1 << 20


def decode_any(content: bytes) -> Iterable[tuple[str, Iterable[Cell]]]:
    """Decode a binary or XML workbook, detected by file signature since both use ``.XLS``."""
    is_binary = content.startswith(spreadsheet_binary.SIGNATURE)
    return (spreadsheet_binary if is_binary else spreadsheet_xml).sheets(
        content, ENCODING
    )


def cell_text(value: str | float) -> str:
    """Return strings unchanged and numbers in their shortest round-trip form, e.g. ``1.0``."""
    return value if isinstance(value, str) else repr(value)


def _encode_cell_runs(text_by_col: dict[int, str]) -> list[dict]:
    """Group adjacent non-empty cells into runs, each with the ``gap`` of empty cells before it."""
    runs, next_col_idx = [], 0
    for col_idx, text in sorted(text_by_col.items()):
        if text:
            if col_idx > next_col_idx or not runs:
                runs.append({"gap": col_idx - next_col_idx, "cells": []})
            runs[-1]["cells"].append(text)
            next_col_idx = col_idx + 1
    return runs


def _build_sparse_sheet(cells: Iterable[Cell]) -> dict:
    """Return a sheet's dimensions, first row and non-empty rows, linked by ``next_idx``."""
    grid: dict[int, dict[int, str]] = defaultdict(dict)
    for row_idx, col_idx, value in cells:
        grid[row_idx][col_idx] = cell_text(value)
    if not grid:
        return {"n_rows": 0, "n_cols": 0, "rows": []}
    n_rows = max(grid) + 1
    n_cols = max(map(max, grid.values())) + 1
    min_idx = min(min(grid), *map(min, grid.values()))
    if min_idx < 0 or n_rows > _STORABLE_ROWS or n_cols > _STORABLE_COLUMNS:
        raise ValueError("a cell has an impossible position")

    row_runs = {0: []} | {
        idx: runs for idx in sorted(grid) if (runs := _encode_cell_runs(grid[idx]))
    }
    rows = [
        {"row_idx": idx, "next_idx": next_idx, "runs": row_runs[idx]}
        for idx, next_idx in pairwise([*row_runs, n_rows])
    ]
    return {"n_rows": n_rows, "n_cols": n_cols, "rows": rows}


def read_workbook(
    content: bytes, sheet_names: Container[str] | None, decoder: Decoder
) -> dict:
    """Decode the requested sheets into sparse form, reporting any decoding error in ``problem``.

    If several sheets share a name, only the first is kept.
    """
    sheets_by_name = {}
    try:
        for name, cells in decoder(content):
            if name not in sheets_by_name and (
                sheet_names is None or name in sheet_names
            ):
                sheets_by_name[name] = {"sheet": name, **_build_sparse_sheet(cells)}
    except (ValueError, LookupError, ParseError, struct.error) as error:
        return {"problem": f"{type(error).__name__}: {error}", "sheets": []}
    return {"problem": None, "sheets": list(sheets_by_name.values())}


def in_small_arrays(
    contents: pa.Array, results: Iterable, kind: pa.DataType
) -> Iterator[pa.Array]:
    """Yield lazily computed per-file results as Arrow arrays, flushing after about 1 MiB of input.

    As Python objects, the cells of a whole batch would use several times the batch's memory.
    """
    buffer, input_bytes = [], 0
    for length, result in zip(pc.binary_length(contents).to_pylist(), results):
        buffer.append(result)
        if (input_bytes := input_bytes + (length or 0)) >= _CHUNK_BYTES:
            yield pa.array(buffer, kind)
            buffer, input_bytes = [], 0
    if buffer:
        yield pa.array(buffer, kind)
