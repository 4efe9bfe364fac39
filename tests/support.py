"""Helpers for building test data and comparing results."""

import datetime
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from reportlake.layouts import Layout
from reportlake.sources.decoding import in_small_arrays
from reportlake.sources.tables import TABLE_SCHEMAS, literal_table

NOON = datetime.datetime(2023, 1, 15, 12)
PERIOD_LABELS = ("44561.0", "44592.0", "44620.0", "44651.0")


def write_table(path: Path, table_name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables to ``folder``; unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def landed_row(
    report_id=1,
    row_no=0,
    market_id=1,
    received_at=NOON,
    banco="Alfa",
    cartera="100.0",
    participacion="50.0",
    ranking="1.0",
    periodo=PERIOD_LABELS[0],
    tipo_entidad="BANCOS",
) -> tuple:
    metadata = (report_id, row_no, market_id, received_at)
    return (*metadata, banco, cartera, participacion, ranking, periodo, tipo_entidad)


def make_landed_df(spark, rows, product="colocaciones") -> DataFrame:
    schema = f"tipoproducto string, {TABLE_SCHEMAS[product]}"
    return literal_table(spark, [(product, *row) for row in rows], schema)


def report_grid(layout: Layout, n_rows: int = 92) -> list[list]:
    """Build a grid whose measures encode their row and column; unused cells hold "decoy"."""
    grid = [["decoy"] * layout.width for _ in range(92)]
    for col, label in zip(layout.label_cols, PERIOD_LABELS):
        grid[layout.skip_rows][col] = float(label)
    for section_idx, row in enumerate(layout.title_rows):
        grid[row][1] = f"TYPE {section_idx}"
    for row in layout.data_rows:
        grid[row][1:] = [
            f"Bank {row}",
            *(float(row * 100 + col) for col in range(2, layout.width)),
        ]
    return grid[:n_rows]


def as_sheet_rows(workbook: str, sheet: str, grid: list[list]) -> list[tuple]:
    return [
        (workbook, sheet, i, [str(value) for value in row])
        for i, row in enumerate(grid)
    ]


def workbook_xml(body: str, declaration: str = '<?xml version="1.0"?>') -> bytes:
    namespace = "urn:schemas-microsoft-com:office:spreadsheet"
    text = f'{declaration}<Workbook xmlns="{namespace}" xmlns:ss="{namespace}">{body}</Workbook>'
    return text.encode("cp1252")


def xml_workbook(sheets: dict[str, list[list]]) -> bytes:
    def render_cell(value) -> str:
        cell_type = "String" if isinstance(value, str) else "Number"
        text = escape(str(value), {"\r": "&#13;"})
        return f'<Cell><Data ss:Type="{cell_type}">{text}</Data></Cell>'

    def render_sheet(name: str, grid: list[list]) -> str:
        rows = "".join(f"<Row>{''.join(map(render_cell, row))}</Row>" for row in grid)
        return f"<Worksheet ss:Name={quoteattr(name)}><Table>{rows}</Table></Worksheet>"

    return workbook_xml(
        "".join(render_sheet(name, grid) for name, grid in sheets.items())
    )


def make_large_workbooks(spark, layout: Layout) -> list[tuple]:
    """Build eight valid synthetic workbooks per core, each padded with spaces to 1 MiB."""
    content = xml_workbook({layout.sheet: report_grid(layout)}).ljust(1 << 20)
    count = 8 * spark.sparkContext.defaultParallelism
    return [(f"{i}/{layout.file_name}", NOON, content) for i in range(count)]


def make_batch_size_guard(max_bytes: int):
    """Wrap ``in_small_arrays`` to fail if a worker receives a batch larger than ``max_bytes``."""

    def check_batch_size(contents, results, arrow_type):
        if contents.nbytes > max_bytes:
            raise MemoryError(f"a worker was sent {contents.nbytes} bytes at once")
        return in_small_arrays(contents, results, arrow_type)

    return check_batch_size


def to_multiset(rows: DataFrame) -> Counter:
    """Collect rows into a multiset, ignoring order but preserving duplicates."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows.collect()
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(column.type) for column in table.schema]

    def sort_key(row: tuple) -> list:
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return [
            exact_values,
            [value or 0.0 for value, is_float in zip(row, float_mask) if is_float],
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11)
    return left == right


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(tables_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result; return the row count."""
    expected = run_sql(sql, tables_dir)
    assert result_df.dtypes == [
        (
            column.name,
            from_arrow_type(column.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for column in expected.schema
    ]
    actual_rows = _sorted_rows(result_df.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_is_close, row, expected_row)), f"{row} != {expected_row}"
    return len(actual_rows)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_flaky_touch(touch, path_substring: str):
    """Wrap ``files.touch`` to fail the first time a path contains ``path_substring``."""
    failed_paths = []

    def touch_or_fail(spark, path: str) -> None:
        if path_substring in path and not failed_paths:
            failed_paths.append(path)
            raise OSError(f"storage lost at {path}")
        touch(spark, path)

    return touch_or_fail


def count_rows_per_file(folder: Path) -> Counter:
    """Return the row count of each Parquet part file under ``folder``, recursively."""
    return Counter(
        {part: pq.read_metadata(part).num_rows for part in folder.rglob("part-*")}
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Run ``action`` and return the number of shuffle bytes it writes."""

    def get_total_shuffle_write() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
