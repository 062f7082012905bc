"""Death records extracted from archives: CSV lines with a header, parsed by column name.

Each member's first line is its header. Headers (one per member) are read first; every data line
is parsed once with ``from_csv`` into positional text fields, and each output column takes the
field at the position its name has in that member's header. No schema-inference pass is made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.functions import lenient_int
from corazon.operators import bounded_broadcast

DEATH_FIELDS = (
    "ENT_RESID", "MUN_RESID", "ENT_OCURR", "CAUSA_DEF", "SEXO", "EDAD", "DIA_OCURR", "MES_OCURR",
    "ANIO_OCUR", "DIA_NACIM", "MES_NACIM", "ANIO_NACIM", "TIPO_DEFUN", "ANIO_REGIS",
)
TEXT_FIELDS = ("CAUSA_DEF",)
SUBJECT_WORD = "defunciones"


def parse_death_lines(lines: DataFrame, fields: Sequence[str] = DEATH_FIELDS) -> DataFrame:
    """Typed death rows from member lines (RUTA, MIEMBRO, LINEA, TEXTO) of death members."""
    members = lines.where(F.lower("MIEMBRO").contains(SUBJECT_WORD))
    headers = members.where(F.col("LINEA") == 1).select(
        "RUTA", "MIEMBRO", F.transform(F.split("TEXTO", ",", -1), F.upper).alias("__header")
    )
    # One header per member: the lookup is as small as the number of archives.
    count, widest = headers.agg(F.count("*"), F.max(F.size("__header"))).first()
    width = widest or len(fields)
    header_side = bounded_broadcast(headers, count)
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    data = members.where(F.col("LINEA") > 1).join(header_side, ["RUTA", "MIEMBRO"], "inner")
    parsed = data.select("RUTA", "__header", F.from_csv("TEXTO", schema, {"sep": ","}).alias("__row"))
    values = F.array(*[F.col(f"__row.f{i}") for i in range(width)])
    parsed = parsed.select("RUTA", "__header", values.alias("__values"))

    def field(name: str):
        pos = F.array_position("__header", F.lit(name))
        text = F.when(pos > 0, F.element_at("__values", pos.cast("int")))
        return (text if name in TEXT_FIELDS else lenient_int(text)).alias(name)

    return parsed.select("RUTA", *[field(c) for c in fields])
