"""Read cell values from a workbook saved as an XML spreadsheet."""

from collections.abc import Iterator
from xml.etree import ElementTree

_NAMESPACE = "{urn:schemas-microsoft-com:office:spreadsheet}"
_WORKSHEET, _ROW, _CELL, _DATA = (
    _NAMESPACE + tag for tag in ("Worksheet", "Row", "Cell", "Data")
)
_NAME, _INDEX, _TYPE = (
    _NAMESPACE + attribute for attribute in ("Name", "Index", "Type")
)
_ROW_SPAN = _NAMESPACE + "Span"
_CELL_SPAN = _NAMESPACE + "MergeAcross"


def _index_elements(
    elements, span_attr: str
) -> Iterator[tuple[int, ElementTree.Element]]:
    """Yield each element with its 0-based position.

    An element without a 1-based ``Index`` attribute follows the span of the previous element.
    """
    position = 0
    for element in elements:
        if index := element.get(_INDEX):
            position = int(index) - 1
        yield position, element
        span = element.get(span_attr)
        position += 1 + int(span) if span else 1


def _parse_cell_value(cell: ElementTree.Element) -> str | float:
    data = cell.find(_DATA)
    if data is None:
        return ""
    text = "".join(data.itertext()) if len(data) else data.text or ""
    try:
        return float(text) if data.get(_TYPE) == "Number" else text
    except ValueError:
        return text


def _iter_cells(sheet: ElementTree.Element) -> Iterator[tuple[int, int, str | float]]:
    for row_idx, row in _index_elements(sheet.iter(_ROW), _ROW_SPAN):
        for col_idx, cell in _index_elements(row.findall(_CELL), _CELL_SPAN):
            yield row_idx, col_idx, _parse_cell_value(cell)


def sheets(content: bytes, encoding: str) -> Iterator[tuple[str, Iterator]]:
    """Yield each sheet's name and (row, column, value) cells, ignoring any declared encoding."""
    for sheet in ElementTree.fromstring(content.decode(encoding)).findall(_WORKSHEET):
        yield sheet.get(_NAME, ""), _iter_cells(sheet)
