"""Uploaded entry files (CSV and XLSX) as data lines.

Spark's CSV reader applies one header to a whole folder by position, which misaligns files
whose columns differ, and Spark has no XLSX reader.  So uploads are read with the
``binaryFile`` source (one row per file) and each file is decoded by a small Python helper
inside ``mapInPandas``: rows are spread over tasks by file, each task decodes its files with
the standard library (``csv``; ``zipfile`` and ``xml.etree`` for workbooks), and the result
has the same shape as stored import lines -- (file_name, line_no, header, cells,
received_at) -- so the rest of the import is ordinary DataFrame work.

A file's arrival time is its modification time.  A file that cannot be decoded yields one
row with status 'unreadable' and no cells.  Files reach the decoder in Arrow batches of
``spark.sql.execution.arrow.maxRecordsPerBatch`` rows; keep it small (``build_session`` sets
64) so a task holds a few files at a time.  Decoded lines leave a task in batches, so beside a file's
bytes it never holds all of the file's lines.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import batched
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
DECODED_SCHEMA = ("file_name string, line_no bigint, header array<string>, cells array<string>, "
                  "received_at timestamp, status string")
BOM = "\ufeff"
LINES = 10_000  # decoded lines that leave a task at a time

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def read_files(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Files under ``folder`` whose name fits the glob ``names``, as (path, modificationTime, length, content).

    Other files are left out before their bytes are read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", names).load(folder))


def file_extension(name: str) -> str:
    return posixpath.splitext(name)[1].lower()


def decode_csv(content: bytes) -> Iterator[list[str]]:
    """Rows of a UTF-8 CSV file (optional byte-order mark; quoted commas, quotes and line breaks), one at a time."""
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    yield from csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline=""))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Undo the workbook escape of characters XML cannot hold (``_x000B_``; ``_x005F_`` is '_')."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(node) -> str:
    """Text of a shared or inline string: its own <t>, or the <t> of each rich-text run."""
    own = node.find(f"{_MAIN}t")
    if own is not None:
        return _unescape(own.text or "")
    return _unescape("".join((t.text or "") for r in node.findall(f"{_MAIN}r") for t in r.findall(f"{_MAIN}t")))


def _elements(file, tag: str, parent: str) -> Iterator[ElementTree.Element]:
    """The ``tag`` elements directly under ``parent``, each dropped from memory once it has been used."""
    above = []
    for event, node in ElementTree.iterparse(file, ("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == tag and above and above[-1].tag == parent:
            yield node
            above[-1].remove(node)


def decode_xlsx(content: bytes) -> Iterator[tuple[int, list[str]]]:
    """(sheet row number, cell texts) of the first worksheet, skipped cells as empty text, one row at a time.

    Only the workbook's list of shared texts is held as a whole.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets").findall(f"{_MAIN}sheet")[0]
    rid = first.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall(f"{_PKG}Relationship") if r.get("Id") == rid)
    sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        with book.open("xl/sharedStrings.xml") as texts:
            shared = [_text_of(si) for si in _elements(texts, f"{_MAIN}si", f"{_MAIN}sst")]
    sheet = book.open(sheet_path)
    for pos, row in enumerate(_elements(sheet, f"{_MAIN}row", f"{_MAIN}sheetData"), start=1):
        number = int(row.get("r") or pos)
        cells: dict[int, str] = {}
        for i, c in enumerate(row.findall(f"{_MAIN}c")):
            idx = _column_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "s":
                text = shared[int(v.text)] if v is not None and v.text else ""
            elif kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                text = _text_of(node) if node is not None else ""
            elif kind == "b":
                text = "TRUE" if v is not None and v.text == "1" else "FALSE"
            else:
                text = v.text if v is not None and v.text is not None else ""
            cells[idx] = text
        width = max(cells) + 1 if cells else 0
        yield number, [cells.get(i, "") for i in range(width)]


def _decode_one(name: str, content: bytes) -> Iterator[tuple[int, list[str], list[str]]]:
    """(line_no, header, cells) of one file's data lines, one at a time."""
    if file_extension(name) == ".xlsx":
        rows = decode_xlsx(content)
        head_no, header = next(rows, (0, []))
        header = [h.replace(BOM, "") for h in header]
        yield from ((no - head_no, header, cells) for no, cells in rows if any(c != "" for c in cells))
    else:
        rows = decode_csv(content)
        header = next(rows, [])
        yield from ((i, header, cells) for i, cells in enumerate(filter(None, rows), start=1))


def _readable(name: str, content: bytes) -> bool:
    """Whether the file decodes to its end."""
    try:
        for _ in _decode_one(name, content):
            pass
    except Exception:
        return False
    return True


def _decode_batches(batches):
    """Decoded lines, at most ``LINES`` at a time, or one row for a file that can't be read.

    A file is read through once before its first line leaves, so that a file damaged near its end adds no lines.
    """
    columns = ["file_name", "line_no", "header", "cells", "received_at", "status"]
    for pdf in batches:
        for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
            name, content = unquote(posixpath.basename(path)), bytes(content)
            if not _readable(name, content):
                yield pd.DataFrame([(name, None, None, None, mtime, "unreadable")], columns=columns)
                continue
            for lines in batched(_decode_one(name, content), LINES):
                yield pd.DataFrame([(name, *line, mtime, "ok") for line in lines], columns=columns)


def decode_entry_files(files: DataFrame) -> DataFrame:
    """Binary file rows -> decoded data lines (see module docstring); received_at is wall-clock UTC."""
    decoded = files.select("path", "modificationTime", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)
    return decoded.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def fields_map() -> F.Column:
    """Header text (mark removed) -> cell text; missing trailing cells are empty; first of repeated names wins."""
    names = F.transform(F.col("header"), lambda h: F.regexp_replace(h, BOM, ""))
    keys = F.array_distinct(names)
    values = F.transform(keys, lambda n: F.coalesce(
        F.get(F.col("cells"), (F.array_position(names, n) - 1).cast("int")), F.lit("")))
    return F.map_from_arrays(keys, values)


def read_entry_csv(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of the CSV uploads (any case of .csv); see ``_read_format``."""
    return _read_format(files, ".csv")


def read_entry_xlsx(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of the XLSX uploads (any case of .xlsx); see ``_read_format``."""
    return _read_format(files, ".xlsx")


def _read_format(files: DataFrame, extension: str) -> tuple[DataFrame, DataFrame]:
    """Data lines as (file_name, line_no, fields), and unreadable files as (file_name, reason)."""
    from ledgerline.session import checkpoint_root

    checkpoint_root(files.sparkSession)
    lines = decode_entry_files(files.filter(F.lower(F.col("path")).endswith(extension))).checkpoint()
    rows = lines.filter(F.col("status") == "ok").select("file_name", "line_no", fields_map().alias("fields"))
    rejects = lines.filter(F.col("status") != "ok").select("file_name", F.lit("unreadable_file").alias("reason"))
    return rows, rejects
