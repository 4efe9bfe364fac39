"""Read input tables, stored in a folder as ``<name>.parquet``, with their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reportlake.operators.star import stack_products
from reportlake.schemas import PRODUCTS

_LANDED_SCHEMA = (
    "report_id bigint, row_no int, market_id bigint, received_at timestamp_ntz, banco string, "
    "cartera string, participacion string, ranking string, periodo string, tipo_entidad string"
)
TABLE_SCHEMAS = {
    "workbook_files": "workbook string, received_at timestamp_ntz, content binary",
    "sheet_rows": "workbook string, sheet string, row_idx int, cells array<string>",
    "workload_lines": "file_path string, line_no int, received_at timestamp_ntz, line string",
    **dict.fromkeys(PRODUCTS, _LANDED_SCHEMA),
    "markets": "market_id bigint, market_name string, region_name string",
    "institution_changes": (
        "change_id bigint, kind string, banco string, sucesor string, effective_on date"
    ),
    "report_layouts": (
        "band_id bigint, sheet string, tipoproducto string, skip_rows int, title_row int, "
        "n_rows int, label_cols array<int>"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_products(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the landed rows of each product."""
    return {product: read_table(spark, folder, product) for product in PRODUCTS}


def read_landed(
    spark: SparkSession, folder: str, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Read and union the landed rows of the given products, tagged with ``tipoproducto``."""
    return stack_products(
        {product: read_table(spark, folder, product) for product in products}
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read one input table as a stream that picks up new part files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # A plain path must be a directory; a glob also matches a table that is a single file.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{folder}/{{{name}.parquet}}"
    )


def stream_landed(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the landed rows of both products as one stream."""
    return stack_products(
        {
            product: stream_table(spark, folder, product, files_per_batch)
            for product in PRODUCTS
        }
    )


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a local relation from a few literal rows, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
