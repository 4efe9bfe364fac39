"""Column names and declared schemas shared by all jobs.

Columns keep the Spanish terms of the source reports: ``banco`` is the institution,
``cartera`` and ``monto`` its balance, ``participacion`` its market share, ``periodo`` the period
label, ``tipo_entidad`` the institution type and ``tipoproducto`` the product.
"""

from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

LOANS = "colocaciones"
DEPOSITS = "depositos"
PRODUCTS = (LOANS, DEPOSITS)

# The six columns of a long-format report and their header names in delimited files.
REPORT_COLUMNS = (
    "banco",
    "cartera",
    "participacion",
    "ranking",
    "periodo",
    "tipo_entidad",
)
REPORT_CAPTIONS = (
    "BANCO",
    "CARTERA",
    "% DE PARTICIP.",
    "LUGAR RANKING",
    "Periodo",
    "Tipo Entidad",
)

# The three report measures and their published data types.
MEASURE_TYPES = {
    "cartera": DecimalType(10, 2),
    "participacion": DecimalType(10, 4),
    "ranking": DecimalType(10, 2),
}
MEASURES = tuple(MEASURE_TYPES)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


REPORT_SCHEMA = _build_schema(**dict.fromkeys(REPORT_COLUMNS, StringType()))

INSTITUTIONS = "bancos"
PERIODS = "periodo"
FACT = "colocaciones_depositos"

# The star schema, in load order: dimensions first, so that no fact row is visible before them.
STAR_SCHEMAS = {
    INSTITUTIONS: _build_schema(banco=StringType(), tipo_entidad=StringType()),
    PERIODS: _build_schema(periodo=StringType()),
    FACT: _build_schema(
        banco=StringType(),
        monto=MEASURE_TYPES["cartera"],
        participacion=MEASURE_TYPES["participacion"],
        ranking=MEASURE_TYPES["ranking"],
        periodo=StringType(),
        tipoproducto=StringType(),
    ),
}
FACT_COLUMNS = tuple(STAR_SCHEMAS[FACT].names)
