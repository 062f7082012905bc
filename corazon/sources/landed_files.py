"""Landed discharge text files: header sniffing and a by-name ingest of drifting layouts.

Each yearly file has its own delimiter ('|' or ','), header case and column order. Files are chosen
by name, so others are never opened, and their first lines are read. Files are then grouped by their
exact header line and each group is read with Spark's CSV reader, whose columns bind by position to
that header, and the groups are unioned by column name. Columns never bind by position across files
with different headers.
"""

from __future__ import annotations

import io
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corazon.operators import ensure_columns, union_by_name, uppercase_columns
from corazon.sources.delimited import empty_to_null, reject_workbooks
from corazon.sources.tables import DISCHARGE_FIELDS, SNAPSHOT, SOURCE

DISCHARGE_FILE_MARK = "egreso"
PIPE = "|"
COMMA = ","


def _file_path() -> Column:
    """Path of the scanned file as text; Spark gives it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _literal(path: str) -> str:
    """A path whose characters all stand for themselves when Spark expands patterns in it."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _relative(path: Column, root: str) -> Column:
    """Path of a scanned file relative to the landing root."""
    marker = re.sub(r"^\w+:(//[^/]*)?", "", root.rstrip("/")) + "/"
    return path.substr(F.instr(path, marker) + len(marker), F.length(path))


def discharge_file_paths(spark: SparkSession, root: str, mark: str = DISCHARGE_FILE_MARK, newest_only: bool = False) -> list[str]:
    """Files under ``root`` whose name contains ``mark``, listed without reading them.

    With ``newest_only`` just the latest snapshot of each source, as told by the file names.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{mark}*")
    files = reader.load(root).select("path", *source_and_snapshot(F.col("path")))
    if newest_only:
        newest = F.max(SNAPSHOT).over(Window.partitionBy(SOURCE))
        files = files.withColumn("__newest", newest).where(F.col(SNAPSHOT).eqNullSafe(F.col("__newest")))
    paths = sorted(r["path"] for r in files.select("path").collect())  # one short text per file
    reject_workbooks(paths)
    return paths


def source_and_snapshot(path: Column) -> tuple[Column, Column]:
    """Source and snapshot date of a file named ``<source>_<yyyyMMdd>.<extension>``.

    Without a date in its name, a file is its own source and its snapshot is NULL.
    """
    stem = F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*$", "")
    date = F.try_to_date(F.nullif(F.regexp_extract(stem, r"_(\d{8})$", 1), F.lit("")), "yyyyMMdd")
    source = F.when(date.isNull(), stem).otherwise(F.regexp_replace(stem, r"_\d{8}$", ""))
    return source.alias(SOURCE), date.alias(SNAPSHOT)


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that Spark listed, and the path in it."""
    # A path with a scheme is taken as percent-encoded, one without as it is.
    return fs.FileSystem.from_uri(quote(path, safe="/:") if re.match(r"\w+:/", path) else path)


def _first_line(path: str) -> str | None:
    """First line of a file without its break, None if the file is empty. Only its beginning is read."""
    store, place = store_of(path)
    with io.TextIOWrapper(store.open_input_stream(place), "utf-8-sig", errors="replace") as text:
        return text.readline().removesuffix("\n") if store.get_file_info(place).size else None


def first_lines(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """First line of each file that has one, read by one job however many files there are."""

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(line=batch["path"].map(_first_line))

    files = spark.createDataFrame([(path,) for path in paths], "path string")
    return dict(files.mapInPandas(opened, "path string, line string").where("line IS NOT NULL").collect())  # one header per file


def _header_columns(first_line: str) -> list[Column]:
    """Delimiter and upper-cased column names told by a file's first line."""
    sep = F.when(F.contains(first_line, F.lit(PIPE)), F.lit(PIPE)).otherwise(F.lit(COMMA))
    fields = F.when(sep == PIPE, F.split(first_line, r"\|", -1)).otherwise(F.split(first_line, ",", -1))
    return [sep.alias("SEPARADOR"), F.transform(fields, F.upper).alias("COLUMNAS")]


def describe_files(spark: SparkSession, root: str, mark: str = DISCHARGE_FILE_MARK) -> DataFrame:
    """One row per landed file under ``root``: RUTA (relative), SEPARADOR, COLUMNAS, LINEAS, LEIDO.

    One scan counts the lines of all files. The first line of a file is the earliest one of its first
    split. LEIDO is true when the file name contains ``mark`` (case-sensitive).
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root).select(
        _file_path().alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    per_file = lines.groupBy("path").agg(
        F.min(F.when(F.col("block") == 0, F.struct("pos", "value"))).getField("value").alias("first_line"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_file.select(
        _relative(F.col("path"), root).alias("RUTA"),
        *_header_columns("first_line"),
        (F.col("n") - 1).alias("LINEAS"),
        F.substring_index("path", "/", -1).contains(mark).alias("LEIDO"),
    )


def discharge_file_headers(spark: SparkSession, root: str, mark: str = DISCHARGE_FILE_MARK) -> DataFrame:
    """RUTA, SEPARADOR and COLUMNAS of each file that the discharge reader takes, from first lines alone."""
    headers = first_lines(spark, discharge_file_paths(spark, root, mark))
    rows = spark.createDataFrame(list(headers.items()), "path string, first_line string")
    return rows.select(_relative(F.col("path"), root).alias("RUTA"), *_header_columns("first_line"))


def schema_drift(headers: DataFrame, expected: Sequence[str] = DISCHARGE_FIELDS) -> DataFrame:
    """Per file (RUTA, COLUMNAS), expected columns missing from its header and unexpected ones present."""
    wanted = F.array(*[F.lit(c) for c in expected])
    missing = headers.select("RUTA", F.explode(F.array_except(wanted, F.col("COLUMNAS"))).alias("COLUMNA"),
                          F.lit("FALTA").alias("ESTADO"))
    extra = headers.select("RUTA", F.explode(F.array_except(F.col("COLUMNAS"), wanted)).alias("COLUMNA"),
                        F.lit("EXTRA").alias("ESTADO"))
    return missing.unionByName(extra)


def read_discharge_files(
    spark: SparkSession,
    root: str,
    fields: Sequence[str] = DISCHARGE_FIELDS,
    mark: str = DISCHARGE_FILE_MARK,
    encoding: str = "UTF-8",
    newest_only: bool = False,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Every data line of every discharge file under ``root`` as strings, aligned by column name.

    Columns a file lacks are NULL and columns outside ``fields`` are dropped. Empty fields are NULL;
    quoted fields may hold the delimiter. RUTA is the file's path relative to ``root``. ``encoding`` is
    that of the values, such as ``ISO-8859-1``. ``newest_only`` leaves out files that a later snapshot
    of the same source replaces. ``paths`` names the files to read instead of all discharge files.
    """
    if paths is None:
        paths = discharge_file_paths(spark, root, mark, newest_only)
    reject_workbooks(paths)
    groups: dict[tuple[str, str], list[str]] = defaultdict(list)
    for path, header in first_lines(spark, paths).items():
        groups[(PIPE if PIPE in header else COMMA, header)].append(path)
    frames = []
    for (sep, _header), alike in sorted(groups.items()):
        raw = spark.read.csv([_literal(p) for p in sorted(alike)], encoding=encoding, sep=sep, header=True, inferSchema=False, quote='"', escape='"')
        frame = uppercase_columns(raw)
        frame = ensure_columns(frame, fields).select(
            _relative(_file_path(), root).alias("RUTA"), *[empty_to_null(c) for c in fields]
        )
        frames.append(frame)
    if not frames:
        schema = "RUTA string, " + ", ".join(f"{c} string" for c in fields)
        return spark.createDataFrame([], schema)
    return union_by_name(frames)
