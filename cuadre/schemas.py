"""The export's column contract and explicit schemas for all inputs. No schema is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cuadre.functions.text import column_name

# The 32 headers of an export, in the order the tax authority delivers them, with their types.
EXPORT_HEADERS: dict[str, DataType] = {
    "Tipo de documento": StringType(),
    "CUFE/CUDE": StringType(),
    "Folio": StringType(),
    "Prefijo": StringType(),
    "Divisa": StringType(),
    "Forma de Pago": StringType(),
    "Medio de Pago": StringType(),
    "Fecha Emisión": StringType(),
    "Fecha Recepción": StringType(),
    "NIT Emisor": StringType(),
    "Nombre Emisor": StringType(),
    "NIT Receptor": StringType(),
    "Nombre Receptor": StringType(),
    "IVA": DoubleType(),
    "ICA": DoubleType(),
    "IC": DoubleType(),
    "INC": DoubleType(),
    "Timbre": DoubleType(),
    "INC Bolsas": DoubleType(),
    "IN Carbono": DoubleType(),
    "IN Combustibles": DoubleType(),
    "IC Datos": DoubleType(),
    "ICL": DoubleType(),
    "INPP": DoubleType(),
    "IBUA": DoubleType(),
    "ICUI": DoubleType(),
    "Rete IVA": DoubleType(),
    "Rete Renta": DoubleType(),
    "Rete ICA": DoubleType(),
    "Total": DoubleType(),
    "Estado": StringType(),
    "Grupo": StringType(),
}


def fields(**types: DataType) -> list[StructField]:
    """Build nullable struct fields in the order given."""
    return [StructField(name, data_type) for name, data_type in types.items()]


EXPORT = StructType(
    [
        StructField(column_name(header), data_type)
        for header, data_type in EXPORT_HEADERS.items()
    ]
)
EXPORT_COLUMNS = tuple(EXPORT.names)
AMOUNT_COLUMNS = tuple(field.name for field in EXPORT if field.dataType == DoubleType())

# Source files are keyed by name and load time, since a later load can reuse a file name.
FILE_KEY = ("archivo", "cargado_en")

WORKBOOKS = StructType(
    fields(archivo=StringType(), cargado_en=TimestampType(), contenido=BinaryType())
)
EXPORT_ROWS = StructType(
    fields(archivo=StringType(), fila=LongType(), cargado_en=TimestampType())
    + EXPORT.fields
)
LANDING = StructType(
    EXPORT.fields + fields(_archivo_origen=StringType(), _fecha_carga=StringType())
)
BRONZE = StructType(LANDING.fields + fields(periodo=DateType()))

RULES = StructType(
    fields(
        grupo=StringType(),
        tipo_de_documento=StringType(),
        categoria=StringType(),
        signo=IntegerType(),
    )
)
LABELS = StructType(
    fields(
        categoria=StringType(),
        etiqueta=StringType(),
        tipo_flujo=StringType(),
        orden=IntegerType(),
    )
)
TERMS = StructType(fields(codigo=StringType(), forma_pago=StringType()))
