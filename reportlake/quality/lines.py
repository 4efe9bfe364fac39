"""Line-level validation of delivered text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.functions.lines import ends_inside_quotes, has_fields, is_blank
from reportlake.schemas import REPORT_COLUMNS
from reportlake.sources.delimited import HEADER


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines that landing would pad, truncate, skip or misparse, with location and reason."""
    line = F.col("line")
    n_fields = len(REPORT_COLUMNS)
    reason = (
        F.when(F.col("line_no") == 0, F.when(line != HEADER, "bad_header"))
        .when(line == HEADER, "repeated_header")
        .when(is_blank(line), "blank")
        .when(ends_inside_quotes(line), "open_quote")
        .when(~has_fields(line, n_fields), "too_few_fields")
        .when(has_fields(line, n_fields + 1), "too_many_fields")
    )
    classified_df = lines_df.select(
        "file_path", "line_no", reason.alias("reason"), "line"
    )
    return classified_df.filter(F.col("reason").isNotNull())
