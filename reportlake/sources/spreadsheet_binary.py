"""Read cell values from a legacy binary workbook (Excel 5 to 2003).

Formatting is ignored, and formulas yield their cached results. Offsets and record types follow
the published [MS-CFB] and [MS-XLS] specifications.
"""

from collections.abc import Iterator
from io import BytesIO
from struct import pack, unpack, unpack_from

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")

_BOF = 0x809
_EOF = 0x0A
_CONTINUE = 0x3C
_FILEPASS = 0x2F
_BOUNDSHEET = 0x85
_SST = 0xFC
_NUMBER = 0x203
_RK = 0x27E
_MULRK = 0xBD
_BOOLERR = 0x205
_FORMULA = 0x06
_STRING = 0x207
_LABEL = 0x204
_RSTRING = 0xD6
_LABELSST = 0xFD
_BLANK = 0x201
_MULBLANK = 0xBE
_UNICODE_VERSION = 0x600


def _unpack_ints(data: bytes) -> tuple[int, ...]:
    return unpack(f"<{len(data) // 4}i", data)


def _read_sector_chain(
    sectors: bytes, size: int, fat: tuple[int, ...], at: int
) -> bytes:
    parts = []
    while at >= 0:
        if len(parts) > len(fat):
            raise ValueError("sector chain loops")
        parts.append(sectors[at * size : (at + 1) * size])
        at = fat[at]
    return b"".join(parts)


def _read_workbook_stream(content: bytes) -> bytes:
    size = 1 << content[30]
    body = content[size:]
    directory_sector, _, cutoff, mini_fat_sector, _, difat_sector, n_difat = (
        unpack_from("<7i", content, 48)
    )
    difat = list(_unpack_ints(content[76:512]))
    for _ in range(min(n_difat, len(body) // size)):
        *fat_sectors, difat_sector = _unpack_ints(
            body[difat_sector * size : (difat_sector + 1) * size]
        )
        difat += fat_sectors
    fat = _unpack_ints(
        b"".join(body[idx * size : (idx + 1) * size] for idx in difat if idx >= 0)
    )
    directory = _read_sector_chain(body, size, fat, directory_sector)
    entries = [
        unpack_from("<64sH50xiI", directory, offset)
        for offset in range(0, len(directory), 128)
    ]
    for name, name_size, start, length in entries:
        if name[:name_size].decode("utf-16-le").rstrip("\0").lower() in (
            "workbook",
            "book",
        ):
            if length >= cutoff:
                return _read_sector_chain(body, size, fat, start)[:length]
            mini_fat = _unpack_ints(
                _read_sector_chain(body, size, fat, mini_fat_sector)
            )
            return _read_sector_chain(
                _read_sector_chain(body, size, fat, entries[0][2]), 64, mini_fat, start
            )[:length]
    raise ValueError("no workbook stream")


class _Record:
    """Sequential reader for the fields of a record and its CONTINUE records."""

    def __init__(self, parts: list[bytes], byte_encoding: str | None):
        self.size = len(parts[0])
        self._part = BytesIO(parts[0])
        self._rest = parts[:0:-1]
        self._byte_encoding = byte_encoding

    def take(self, count: int) -> bytes:
        data = self._part.read(count)
        while len(data) < count:
            self._part = BytesIO(self._rest.pop())
            data += self._part.read(count - len(data))
        return data

    def number(self, count: int) -> int:
        return int.from_bytes(self.take(count), "little")

    def text(self, length_size: int = 2) -> str:
        remaining = self.number(length_size)
        if self._byte_encoding:
            return self.take(remaining).decode(self._byte_encoding)
        flags, utf16_bytes = self.number(1), b""
        trailer_size = (4 * self.number(2) if flags & 8 else 0) + (
            self.number(4) if flags & 4 else 0
        )
        while remaining:
            data = self._part.read(remaining << (flags & 1))
            data = data if flags & 1 else data.decode("latin-1").encode("utf-16-le")
            utf16_bytes = utf16_bytes + data
            remaining = remaining - len(data) // 2
            # A string that continues in the next record has a new character width flag there.
            flags = self.number(1) if remaining else flags
        self.take(trailer_size)
        return utf16_bytes.decode("utf-16-le")


def _iter_records(
    stream: bytes, at: int, byte_encoding: str | None
) -> Iterator[tuple[int, _Record]]:
    """Yield the records of the substream starting at offset ``at``, skipping embedded charts."""
    depth, record_type, parts = 0, None, []
    while record_type != _EOF or depth:
        next_type, size = unpack_from("<HH", stream, at)
        if next_type != _CONTINUE:
            if depth == 1:
                yield record_type, _Record(parts, byte_encoding)
            record_type, parts = next_type, []
            depth += (record_type == _BOF) - (record_type == _EOF)
        parts.append(stream[at + 4 : at + 4 + size])
        at += 4 + size


def _decode_rk_numbers(record: _Record) -> Iterator[float]:
    for _ in range((record.size - 4) // 6):
        (bits,) = unpack("<2xi", record.take(6))
        value = (
            float(bits >> 2) if bits & 2 else unpack("<d", pack("<ii", 0, bits & ~3))[0]
        )
        yield value / 100 if bits & 1 else value


def _parse_formula_result(data: bytes) -> str | float:
    if data[8:10] != b"\xff\xff":
        return unpack("<2xd", data)[0]
    return data[4] if data[2] in (1, 2) else ""


def _iter_cells(
    records: Iterator[tuple[int, _Record]], shared_strings: list[str]
) -> Iterator[tuple]:
    readers = {
        _NUMBER: lambda record: unpack("<2xd", record.take(10)),
        _RK: _decode_rk_numbers,
        _MULRK: _decode_rk_numbers,
        _BOOLERR: lambda record: unpack("<2xB", record.take(3)),
        _FORMULA: lambda record: [_parse_formula_result(record.take(10))],
        _LABELSST: lambda record: [shared_strings[unpack("<2xI", record.take(6))[0]]],
        _BLANK: lambda record: [""],
        _MULBLANK: lambda record: [""] * (record.size // 2 - 3),
    }
    row = col = 0
    for record_type, record in records:
        if record_type in readers:
            row, first_col = unpack("<HH", record.take(4))
            for col, value in enumerate(readers[record_type](record), first_col):
                yield row, col, value
        elif record_type in (_LABEL, _RSTRING):
            yield *unpack("<HH2x", record.take(6)), record.text()
        elif record_type == _STRING:
            yield row, col, record.text()


def sheets(content: bytes, encoding: str) -> Iterator[tuple[str, Iterator]]:
    """Yield each sheet's name and (row, column, value) cells, ignoring any declared code page."""
    stream = _read_workbook_stream(content)
    byte_encoding = (
        None if unpack_from("<H", stream, 4)[0] == _UNICODE_VERSION else encoding
    )
    sheet_entries, shared_strings = [], []
    for record_type, record in _iter_records(stream, 0, byte_encoding):
        if record_type == _FILEPASS:
            raise ValueError("workbook is encrypted")
        if record_type == _BOUNDSHEET:
            sheet_entries.append(
                (*unpack("<IxB", record.take(6)), record.text(length_size=1))
            )
        elif record_type == _SST:
            shared_strings = [
                record.text() for _ in range(unpack("<4xI", record.take(8))[0])
            ]
    for offset, sheet_type, name in sheet_entries:
        if sheet_type == 0:
            yield name, _iter_cells(
                _iter_records(stream, offset, byte_encoding), shared_strings
            )
