"""Row and column layouts of the report sheets.

A sheet starts with a preamble, followed by a label row with one period label per group of three
columns (balance, share, rank). Each subsequent section has a title row and a block of institution
rows. Positions below the preamble are *grid rows*, indexed from the label row (row 0).
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.schemas import DEPOSITS, LOANS, MEASURES
from reportlake.sources.tables import TABLE_SCHEMAS, literal_table

NAME_COL = 1


class Section(NamedTuple):
    """The grid row of a section title and the number of institution rows below it."""

    title_row: int
    n_rows: int


@dataclass(frozen=True)
class Layout:
    """A report format: its source file, sheet name and cell positions."""

    product: str
    file_name: str
    sheet: str
    sections: tuple[Section, ...]
    skip_rows: int
    label_cols: tuple[int, ...]

    @property
    def title_rows(self) -> list[int]:
        """Sheet row indices of the section titles."""
        return [self.skip_rows + section.title_row for section in self.sections]

    @property
    def data_rows(self) -> list[int]:
        """Sheet row indices of the institution records."""
        return [
            title_row + offset
            for title_row, section in zip(self.title_rows, self.sections)
            for offset in range(1, section.n_rows + 1)
        ]

    @property
    def width(self) -> int:
        """Number of columns needed to include the last period's rank."""
        return max(self.label_cols) + len(MEASURES)


# The two standard layouts differ in the length of their last section.
SKIP_ROWS = 4
LABEL_COLS = (2, 5, 8, 11)
_COMMON_SECTIONS = (
    Section(2, 14),
    Section(19, 2),
    Section(24, 1),
    Section(28, 3),
    Section(34, 37),
)
DEPOSITS_LAYOUT = Layout(
    product=DEPOSITS,
    file_name="RankingDepositos.XLS",
    sheet="9648",
    sections=(*_COMMON_SECTIONS, Section(74, 4)),
    skip_rows=SKIP_ROWS,
    label_cols=LABEL_COLS,
)
LOANS_LAYOUT = Layout(
    product=LOANS,
    file_name="RankingColocaciones.XLS",
    sheet="9649",
    sections=(*_COMMON_SECTIONS, Section(74, 9)),
    skip_rows=SKIP_ROWS,
    label_cols=LABEL_COLS,
)
STANDARD_LAYOUTS = (DEPOSITS_LAYOUT, LOANS_LAYOUT)


def build_layout_table(spark: SparkSession, layouts: Iterable[Layout]) -> DataFrame:
    """Build a DataFrame with the ``report_layouts`` schema and one row per section.

    The rows are defined in code and don't grow with the data, so the result has a broadcast hint.
    """
    sections = [(layout, section) for layout in layouts for section in layout.sections]
    rows = [
        (
            band_id,
            layout.sheet,
            layout.product,
            layout.skip_rows,
            *section,
            layout.label_cols,
        )
        for band_id, (layout, section) in enumerate(sections, start=1)
    ]
    return F.broadcast(literal_table(spark, rows, TABLE_SCHEMAS["report_layouts"]))
