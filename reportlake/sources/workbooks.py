"""Read workbooks into DataFrames of files, decoded sheets and sheet rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reportlake.execution import use_small_batches
from reportlake.sources import decoding, spreadsheet_binary, spreadsheet_xml
from reportlake.sources.decoding import (
    Decoder,
    decode_any,
    in_small_arrays,
    read_workbook,
)
from reportlake.sources.listing import Folder

_DECODED_SCHEMA = """
    problem string,
    sheets array<struct<sheet: string, n_rows: int, n_cols: int, rows: array<struct<
        row_idx: int, next_idx: int, runs: array<struct<gap: int, cells: array<string>>>>>>>"""
_ROWS_PER_CHUNK = 10_000

# Pickle the decoders by value so that executors do not need this package installed.
for _module in (decoding, spreadsheet_binary, spreadsheet_xml):
    cloudpickle.register_pickle_by_value(_module)


def list_workbooks(folder: Folder) -> DataFrame:
    """Recursively list all ``.XLS`` files in a folder, including empty ones."""
    return folder.list_files().where(F.lower("path").endswith(".xls"))


def read_listed_workbooks(folder: Folder, listing_df: DataFrame) -> DataFrame:
    """Read the listed files as ``workbook``, ``received_at`` and ``content``."""
    received_at = F.col("modified").cast("timestamp_ntz").alias("received_at")
    files_df = folder.with_content(listing_df)
    return files_df.select(F.col("path").alias("workbook"), received_at, "content")


def read_workbook_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read all ``.XLS`` files under a folder as ``workbook``, ``received_at`` and ``content``.

    Raises ``FileNotFoundError`` if there are none, since extracting them would empty the lake.
    """
    folder = Folder(spark, location)
    listing_df = list_workbooks(folder)
    if listing_df.isEmpty():
        raise FileNotFoundError(f"No .XLS workbook was found below {location}")
    return read_listed_workbooks(folder, listing_df)


def repartition_across_cores(workbooks_df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since decoding costs far more than the shuffle.

    Its few partitions may be skewed or empty. An input with enough partitions is left unchanged.
    """
    n_cores = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if workbooks_df.rdd.getNumPartitions() > 2 * n_cores:
        return workbooks_df
    return workbooks_df.repartition(n_cores, "workbook")


def _decode_content(sheets: Column, decoder: Decoder) -> Column:
    decoded_type = StructType.fromDDL(_DECODED_SCHEMA)
    arrow_type = to_arrow_type(decoded_type)

    @F.arrow_udf(decoded_type)
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for contents, sheet_name_lists in batches:
            results = (
                read_workbook(content.as_py() or b"", sheet_names.as_py(), decoder)
                for content, sheet_names in zip(contents, sheet_name_lists)
            )
            yield from in_small_arrays(contents, results, arrow_type)

    # Marking the UDF nondeterministic stops Spark copying it into a filter and decoding twice.
    return decode.asNondeterministic()("content", sheets)


def decode_sheets(
    workbooks_df: DataFrame,
    sheets: Sequence[str] | Column | None = None,
    decoder: Decoder = decode_any,
) -> DataFrame:
    """Decode each workbook's ``content`` into one row per ``sheet``, with sparse ``rows``.

    No workbook is dropped: one that yields no sheets produces a row with a null ``sheet``, and
    ``problem`` holds the error if the file is unreadable.

    ``sheets`` selects sheets by name, either for all workbooks or per workbook as an array column.
    ``decoder`` maps bytes to (name, cells) pairs and raises ``ValueError`` for an unreadable file.

    Calls :func:`use_small_batches` so that a worker holds only a few files in memory at once.
    """
    use_small_batches(workbooks_df.sparkSession)
    if not isinstance(sheets, Column):
        sheets = F.lit(None if sheets is None else list(sheets)).cast("array<string>")
    passthrough_cols = [name for name in workbooks_df.columns if name != "content"]
    decoded_df = repartition_across_cores(workbooks_df).withColumn(
        "decoded", _decode_content(sheets, decoder)
    )
    return decoded_df.select(
        *passthrough_cols, "decoded.problem", F.inline_outer("decoded.sheets")
    )


def fill_sheets(
    sheets_df: DataFrame, max_rows: int | None = None, max_cols: int | None = None
) -> DataFrame:
    """Expand sparse sheets to one row per ``row_idx``, padding ``cells`` to the sheet width.

    Blank rows are generated in chunks, so an outlier cell far down a sheet does not inflate memory
    use. ``max_rows`` and ``max_cols`` limit the output to each sheet's first rows and columns.
    """
    end_idx = F.least("next_idx", F.lit(max_rows))
    n_cells = F.least("n_cols", F.lit(max_cols))

    def make_padding(count: Column) -> Column:
        return F.array_repeat(F.lit(""), F.least(count, n_cells))

    dense_cells = F.flatten(
        F.transform("runs", lambda run: F.concat(make_padding(run.gap), run.cells))
    )
    chunk_start = F.col("chunk")
    chunk_starts = F.sequence("row_idx", end_idx - 1, F.lit(_ROWS_PER_CHUNK))
    row_indices = F.sequence(
        chunk_start,
        chunk_start + F.least(end_idx - chunk_start, F.lit(_ROWS_PER_CHUNK)) - 1,
    )
    unpadded = F.when(F.col("at") == F.col("row_idx"), F.col("filled")).otherwise(
        F.array()
    )
    cells = F.slice(
        F.concat(unpadded, make_padding(n_cells - F.array_size(unpadded))),
        F.lit(1),
        n_cells,
    )
    return (
        sheets_df.select("*", F.inline_outer("rows"))
        .where(F.col("row_idx").isNull() | (F.col("row_idx") < end_idx))
        .withColumn("filled", dense_cells)
        .withColumn("chunk", F.explode_outer(chunk_starts))
        .withColumn("at", F.explode_outer(row_indices))
        .select(
            *sheets_df.drop("rows").columns,
            F.col("at").alias("row_idx"),
            cells.alias("cells"),
        )
    )


def decode_workbooks(
    workbooks_df: DataFrame,
    sheets: Sequence[str] | Column | None = None,
    decoder: Decoder = decode_any,
) -> DataFrame:
    """Decode each workbook's ``content`` into one row per sheet row, including blank rows.

    Each row has its ``sheet``, that sheet's ``n_rows`` and ``n_cols``, its ``row_idx`` and its
    ``cells``. A workbook with no sheet rows produces a row with a null ``row_idx``. See
    :func:`decode_sheets` for the arguments.
    """
    return fill_sheets(decode_sheets(workbooks_df, sheets, decoder))
