"""A folder of downloads as they come: ZIP archives next to plain text files and code catalogs.

Downloads are named ``<source>_<yyyyMMdd>.<extension>``. The data member of every archive is written as a text
file of that name, in one pass and without shuffling archives. From then on an unpacked file and a
plain one are alike, and the newest of each source counts. Catalogs are the files or folders named
``CAT_<name>``.
"""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corazon.sources.archives import CORRUPT, DAMAGE, MIN_ZIP_BYTES, NO_MEMBER, OK, PIECE_BYTES, TOO_SHORT, pick_member
from corazon.sources.catalogs import CatalogFile
from corazon.sources.landed_files import COMMA, PIPE, source_and_snapshot, store_of
from corazon.sources.tables import SNAPSHOT, SOURCE

ARCHIVE_END = ".zip"
REPORT = "RUTA string, MIEMBRO string, ESTADO string"


def _unpack(path: str, size: int, name: str, store: fs.FileSystem, folder: str) -> tuple[str | None, str]:
    """Write an archive's data member as ``folder/name``; the file appears only when it is whole."""
    member = None
    if size < MIN_ZIP_BYTES:
        return None, TOO_SHORT
    source, place = store_of(path)
    try:
        with source.open_input_file(place) as packed, zipfile.ZipFile(packed) as archive:
            member = pick_member(archive.namelist())
            if member is None:
                return None, NO_MEMBER
            partial = f"{folder}/_partial-{uuid.uuid4().hex}"
            with archive.open(member) as data, store.open_output_stream(partial, compression=None) as target:
                while piece := data.read(PIECE_BYTES):
                    target.write(piece)
    except DAMAGE:
        return member, CORRUPT
    store.move(partial, f"{folder}/{name}")
    return member, OK


def unpack_archives(spark: SparkSession, downloads: str, target: str) -> DataFrame:
    """Write the data member of each ``.zip`` under ``downloads`` into ``target``: ``RUTA, MIEMBRO, ESTADO`` per archive.

    Tasks read archives piece by piece where they lie, so one may be far larger than a task's memory. One that is short, damaged or without a data member
    gives no file, and its state says why. A repeated task replaces its own files with equal ones.
    """
    store, root = fs.FileSystem.from_uri(target)
    store.create_dir(root, recursive=True)

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        disk, folder = fs.FileSystem.from_uri(target)
        for batch in batches:
            rows = [(path, *_unpack(path, size, f"{name}.csv", disk, folder)) for path, name, size in zip(batch["path"], batch["name"], batch["length"])]
            yield pd.DataFrame(rows, columns=["RUTA", "MIEMBRO", "ESTADO"])

    archives = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{ARCHIVE_END}").load(downloads)
    name = F.regexp_replace(F.substring_index("path", "/", -1), r"\.zip$", "")
    return archives.select("path", name.alias("name"), "length").mapInPandas(unpacked, REPORT)


def newest_files(spark: SparkSession, folders: list[str]) -> dict[str, str]:
    """The newest text file of each source in ``folders``, by its name; catalogs and archives are left out."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    named = files.select("path", *source_and_snapshot(F.col("path"))).where(~F.col("path").rlike(r"/CAT_[^/]*(/|$)|\.zip$"))
    newest = named.groupBy(SOURCE).agg(F.max(F.struct(SNAPSHOT, "path"))["path"].alias("path"))
    return dict(newest.collect())  # one short text per source


def catalog_files(spark: SparkSession, folder: str) -> list[CatalogFile]:
    """The catalogs under ``folder``, with the delimiter and encoding that each file shows.

    The first column is the key, the second the label. Bytes that are no UTF-8 are read as ISO-8859-1.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.where(F.col("path").rlike(r"/CAT_[^/]*") & (F.col("length") > 0))
    header = F.rtrim(F.substring_index(F.decode("content", "ISO-8859-1"), "\n", 1))
    found = files.select(
        F.regexp_extract("path", r"^(.*/CAT_[^/]*)", 1).alias("path"),
        F.regexp_extract("path", r"/CAT_([^/.]*)", 1).alias("name"),
        header.alias("header"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("utf8"),
    )
    specs = {}
    for path, name, header, utf8 in found.orderBy("path").collect():  # one header line per catalog
        sep = PIPE if PIPE in header else COMMA
        key, label = header.split(sep)[:2]
        encoding = "UTF-8" if utf8 and specs.get(name, CatalogFile(name, path, key, label)).encoding == "UTF-8" else "ISO-8859-1"
        specs[name] = CatalogFile(name, path, key, label, sep, encoding)
    return list(specs.values())
