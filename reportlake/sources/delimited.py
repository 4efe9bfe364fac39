"""Read and write pipe-delimited text, the format of the WORKLOAD zone and of exports.

Files written by this library may contain quoted line breaks and round-trip exactly. Files
delivered by senders are read one record per line, so that an unbalanced quote corrupts one line
rather than the rest of the file, and so that a large file can be split across tasks.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reportlake.functions.lines import normalize_record, is_blank
from reportlake.operators.ordered import BAND, look_back
from reportlake.schemas import REPORT_CAPTIONS, REPORT_COLUMNS, REPORT_SCHEMA

SEPARATOR = "|"
LINE_END = "\n"
HEADER = SEPARATOR.join(REPORT_CAPTIONS)

_DIALECT = {
    "sep": SEPARATOR,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Multiline CSV is not splittable, so each file is read by one task. This limits that task's size.
ROWS_PER_FILE = 100_000
# Delivered files up to this size are read whole, and larger ones in splits.
WHOLE_FILE_BYTES = 16 << 20


def write_delimited(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with delimited UTF-8 files, each with a header row."""
    (
        rows.write.mode("overwrite")
        .partitionBy(*partition_by)
        .options(**_DIALECT, **_NO_TRIM_OPTIONS, partitionOverwriteMode="static")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path, header=True, emptyValue="", lineSep=LINE_END)
    )


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_delimited` output. Columns match by position; empty strings become null."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(path, header=True, multiLine=True, lineSep=LINE_END).select(
        *schema.names
    )


def write_report(rows: DataFrame, path: str) -> None:
    """Write the six report columns under their header names, keeping row order per partition."""
    write_delimited(rows.select(*REPORT_COLUMNS).toDF(*REPORT_CAPTIONS), path)


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` into the six report columns, passing other columns through.

    Missing fields become null, extra fields are dropped, and an unclosed quote ends with its line.
    """
    line = F.col("line")
    n_fields = len(REPORT_COLUMNS)
    csv_record = F.from_csv(
        normalize_record(line, n_fields), REPORT_SCHEMA.simpleString(), _DIALECT
    )
    # Fast path: nearly all lines have no quotes and only need splitting on the separator.
    parts = (F.nullif(F.get("parts", idx), F.lit("")) for idx in range(n_fields))
    fields = (part.alias(name) for part, name in zip(parts, REPORT_COLUMNS))
    return (
        lines_df.filter(~is_blank(line))
        .withColumn("parts", F.split(line, re.escape(SEPARATOR), n_fields + 1))
        .withColumn(
            "line", F.when(line.contains('"'), csv_record).otherwise(F.struct(*fields))
        )
        .select("*", "line.*")
        .drop("line", "parts")
    )


def _is_product_file(product: str) -> Column:
    return F.col("_metadata.file_path").rlike(rf"{product}\.csv(/part-[^/]*)?\z")


def _skip_file_headers(whole_files_df: DataFrame, line_end: str | None) -> DataFrame:
    lines = F.split("value", re.escape(line_end) if line_end else r"\r\n?|\n")
    numbered_df = whole_files_df.select(F.posexplode(lines).alias("line_no", "line"))
    return numbered_df.filter(F.col("line_no") > 0).select("line")


def _skip_first_split_headers(lines_df: DataFrame) -> DataFrame:
    """Drop each file's header. It is always in the first split, so only that split is sorted."""
    in_first_split = F.col("_metadata.file_block_start") == 0
    first_split_df = lines_df.filter(in_first_split).select(
        "value",
        "_metadata.file_path",
        F.monotonically_increasing_id().alias("read_order"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("file_path").orderBy("read_order")
    )
    body_df = (
        first_split_df.withColumn("place", row_number)
        .filter(F.col("place") > 1)
        .select("value")
    )
    return body_df.unionByName(lines_df.filter(~in_first_split).select("value")).toDF(
        "line"
    )


def has_deliveries(spark: SparkSession, folder: str, product: str) -> bool:
    """Return whether :func:`read_deliveries` would find a non-empty file."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    return not lines_df.filter(_is_product_file(product)).isEmpty()


def read_deliveries(
    spark: SparkSession, folder: str, product: str, line_end: str | None = None
) -> DataFrame:
    """Recursively read every ``*<product>.csv`` file or folder of part files under ``folder``.

    The first line of each file is always skipped as its header, and the rest are parsed by
    :func:`parse_records`. Unless ``line_end`` is given, LF, CRLF and CR all end a line.
    """
    is_product = _is_product_file(product)
    is_small = F.col("_metadata.file_size") <= WHOLE_FILE_BYTES
    whole_files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    lines_df = _skip_file_headers(
        whole_files_df.filter(is_product & is_small), line_end
    )
    large_files_df = spark.read.text(
        folder, lineSep=line_end, recursiveFileLookup=True
    ).filter(is_product & ~is_small)
    if not large_files_df.isEmpty():
        lines_df = lines_df.unionByName(_skip_first_split_headers(large_files_df))
    return parse_records(lines_df)


def stream_deliveries(
    spark: SparkSession, folder: str, product: str, line_end: str | None = None
) -> DataFrame:
    """Streaming version of :func:`read_deliveries`. Each file is read whole."""
    files_df = spark.readStream.text(folder, wholetext=True, recursiveFileLookup=True)
    return parse_records(
        _skip_file_headers(files_df.filter(_is_product_file(product)), line_end)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all ``.csv`` files under ``folder`` as a ``workload_lines`` table.

    Large files are read in splits. Lines are numbered within their split and then offset by the
    line count of the preceding splits.
    """
    text_df = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter="*.csv")
    lines_df = text_df.select(
        "_metadata.file_path",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("_metadata.file_block_start").alias(BAND),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    numbered_df = look_back(
        lines_df, ["file_path"], ["read_order"], sums={"line_no": F.lit(1)}
    )
    return numbered_df.select(
        "file_path", F.col("line_no").cast("int"), "received_at", "line"
    )


def _body_lines(lines_df: DataFrame, product: str) -> DataFrame:
    return lines_df.filter(
        F.col("file_path").endswith(f"{product}.csv") & (F.col("line_no") != 0)
    )


def parse_lines(lines_df: DataFrame, product: str, *passthrough_cols: str) -> DataFrame:
    """Parse a product's rows from a table or stream of ``file_path``, ``line_no`` and ``line``."""
    return parse_records(
        _body_lines(lines_df, product).select(*passthrough_cols, "line")
    )


def write_lines(lines_df: DataFrame, folder: str, product: str) -> None:
    """Write a product's archived lines as a delivery that :func:`read_deliveries` can read.

    Lines are compacted into part files unchanged and without a shuffle, which avoids recreating
    millions of small files or one oversized file. Each part file gets its own header.
    """
    # The low 33 bits of the ID are the row number within the partition.
    is_file_start = (
        F.monotonically_increasing_id().bitwiseAND(2**33 - 1) % ROWS_PER_FILE == 0
    )
    text = F.concat_ws(LINE_END, F.when(is_file_start, HEADER), "line")
    writer = _body_lines(lines_df, product).select(text).write.mode("overwrite")
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.text(f"{folder}/{product}.csv", lineSep=LINE_END)
