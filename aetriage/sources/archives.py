"""Expanding staged ZIP archives on the executors.

Spark's file readers do not open ZIP files, so decompression is the one step run
in Python: ``mapInPandas`` turns each archive row into one row per member with
the member's UTF-8 text.  JSON parsing of the members then goes through the same
built-in expressions as extracted documents, so a document read zipped or
extracted yields the same rows.  A damaged archive becomes one error row instead
of failing the task.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aetriage.operators.flatten import flatten_reports, type_tables
from aetriage.sources.documents import (
    document_elements,
    elements_of,
    kept_reports,
    parse_documents,
)
from aetriage.sources.staging import zip_archives

MEMBER_SCHEMA = "path string, member string, text string, error string"


_DAMAGE = (zipfile.BadZipFile, zlib.error, struct.error, UnicodeDecodeError, OSError, EOFError,
           ValueError, RuntimeError, NotImplementedError)


def _members(content: bytes) -> Iterator[tuple]:
    """``member, text, error`` of every member; a damaged archive gives one error row."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for info in archive.infolist():
                if info.is_dir():
                    continue
                try:
                    yield info.filename, archive.read(info).decode("utf-8"), None
                except _DAMAGE as exc:
                    yield info.filename, None, f"unreadable member: {exc}"
    except _DAMAGE as exc:
        yield None, None, f"unreadable archive: {exc}"


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for row in _members(bytes(content)):
                yield pd.DataFrame([(path, *row)], columns=["path", "member", "text", "error"])


def archive_members(staged: DataFrame) -> DataFrame:
    """One row per member of every staged ``.zip`` archive: ``path, member, text,
    error``.  ``text`` is null and ``error`` set when the archive or member cannot
    be read.  A file source packs archives into partitions of at most
    ``spark.sql.files.maxPartitionBytes``, which bounds each Arrow batch."""
    return zip_archives(staged).mapInPandas(_expand, MEMBER_SCHEMA)


_KEYS = ("path", "member", "error")


def archive_elements(staged: DataFrame) -> DataFrame:
    """``document_elements`` of every archive member, with ``member`` and ``error``.

    One pass: archive errors ride along with the member rows, so nothing
    decompressed is cached or read twice.
    """
    return document_elements(parse_documents(archive_members(staged), _KEYS), _KEYS)


def _problem() -> Column:
    """Why a member or archive can't be read, or null."""
    return (F.when(F.col("error").isNotNull(), F.col("error"))
            .when(F.col("status") == "corrupt", F.lit("member is not one JSON document")))


def archive_errors(elements: DataFrame) -> DataFrame:
    """``path, member, error`` of damaged archives and unparsable members among
    ``archive_elements``."""
    return elements.select("path", "member", _problem().alias("error")).where(
        F.col("error").isNotNull())


def archive_report_ids(staged: DataFrame) -> DataFrame:
    """``path, member, safetyreportid, error``: one row per report element of every
    readable member, and one error row per damaged archive or unparsable member."""
    rows = archive_elements(staged)
    return rows.where((F.col("status") != "empty") | F.col("error").isNotNull()).select(
        "path", "member",
        F.when(_problem().isNull(), F.col("safetyreportid")).alias("safetyreportid"),
        _problem().alias("error"))


def archived_reports(elements: DataFrame) -> DataFrame:
    """Typed report header rows of every kept element among ``archive_elements``,
    parsed by the same rules as extracted documents (repeats kept)."""
    kept = kept_reports(elements_of(elements))
    return type_tables({"reports": flatten_reports(kept)})["reports"]
