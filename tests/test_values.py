"""Tests for marker replacement, decimal and period parsing, and name normalization."""

import datetime
import decimal
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reportlake.functions.measures import replace_marker, to_decimal
from reportlake.functions.names import name_key
from reportlake.functions.periods import period_date
from reportlake.operators.star import build_star, cast_measures, replace_markers
from reportlake.schemas import FACT, INSTITUTIONS, MEASURE_TYPES
from reportlake.sources.tables import literal_table
from tests.support import make_landed_df, landed_row, session_settings


def evaluate(spark, column_func, inputs) -> dict:
    df = literal_table(spark, [(text,) for text in inputs], "text string")
    return dict(df.select("text", column_func(F.col("text"))).collect())


def amount(text):
    return to_decimal(text, DecimalType(10, 2))


def test_replace_marker_replaces_all_occurrences(spark):
    expected = {"- - -": "0", "5- - -": "50", "- - - -": "0 -", "- - - - - -": "0 0"}
    expected |= {"---": "---", None: None}
    assert evaluate(spark, replace_marker, expected) == expected


def test_to_decimal_rounds_half_away_from_zero_regardless_of_ansi_mode(spark):
    valid = {
        "1.0": "1.00",
        "1.005": "1.01",
        "-1.005": "-1.01",
        " 12 ": "12",
        "+.5": "0.5",
    }
    valid |= {
        "5.": "5",
        "1e-05": "0",
        "1.2345678E7": "12345678",
        "99999999.99": "99999999.99",
    }
    valid |= {"0e50": "0", "1e-999999999": "0"}
    invalid = [
        "99999999.995",
        "1e8",
        "1e2147483647",
        "",
        " ",
        ".",
        "1e",
        "1,234.5",
        "nan",
        "5%",
    ]
    invalid += ["1_000", "\t1", "1\n", "١٢", "1d", None]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    for ansi_enabled in ("true", "false"):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert evaluate(spark, amount, expected) == expected


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text("0159.-+e ", max_size=11), min_size=100, max_size=200))
def test_to_decimal_matches_python_decimal(spark, inputs):
    def reference_to_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        if abs(float(text)) > 1e9:
            return None
        value = Decimal(text).quantize(Decimal("0.01"), decimal.ROUND_HALF_UP)
        return value if abs(value) < 10**8 else None

    assert evaluate(spark, amount, inputs) == {
        text: reference_to_decimal(text) for text in inputs
    }


def test_period_date_parses_only_strict_excel_serial_and_dd_mm_yyyy_formats(spark):
    expected = {
        "44561.0": datetime.date(2021, 12, 31),
        "00000.0": datetime.date(1899, 12, 30),
        "29/02/2024": datetime.date(2024, 2, 29),
    }
    invalid = [
        "29/02/2023",
        "31/06/2023",
        "01/13/2023",
        "01/01/0000",
        "1/1/2023",
        "44561",
    ]
    expected |= dict.fromkeys([*invalid, "44561.00", "44561.0\n", " 44561.0", "", None])
    assert evaluate(spark, period_date, expected) == expected


def test_name_key_ignores_case_spanish_accents_footnote_markers_and_punctuation(spark):
    expected = {
        "Caja Ñandil S.A. (1)": "cajanandilsa",
        " CAJA\u00a0NANDIL\nSA": "cajanandilsa",
        "Banco 24 (a) (1 )": "banco24a1",
        "Ça": "ça",
        "(12)": "",
    }
    assert evaluate(spark, name_key, expected) == expected


def test_marker_and_precision_are_configurable(spark):
    df = make_landed_df(
        spark, [landed_row(cartera="123456789012.5", ranking="n/a", banco="n/a")]
    )
    measure_types = MEASURE_TYPES | {"cartera": DecimalType(18, 2)}
    row = cast_measures(replace_markers(df, "n/a", "-1"), measure_types).first()
    assert (row.banco, row.monto, row.ranking) == ("n/a", Decimal("123456789012.5"), -1)


def test_fact_rows_are_deduplicated_per_product_after_casting(spark):
    rows = [
        landed_row(cartera="1.001"),
        landed_row(cartera="1.004", tipo_entidad="CAJAS"),
    ]
    landed_df = make_landed_df(spark, rows).unionByName(
        make_landed_df(spark, rows, "depositos")
    )
    star = build_star(landed_df)
    assert sorted(row.tipoproducto for row in star[FACT].collect()) == [
        "colocaciones",
        "depositos",
    ]
    assert star[INSTITUTIONS].count() == 2
