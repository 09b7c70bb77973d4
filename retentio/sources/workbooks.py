"""Delivered spreadsheet workbooks (.xlsx) as sheet rows.

``scan_workbooks`` lists a folder with Spark's ``binaryFile`` source and
decodes each workbook inside a task (``mapInPandas``), so files are decoded
in parallel and nothing passes through the driver. A row keeps every cell
as text plus a flag telling whether the cell was numeric (a date typed as a
number is a day count, which the date repair needs to know).

The decoder is deliberately small: an .xlsx file is a zip of XML parts, and
only the workbook index, the shared strings and the sheet parts are read,
streaming each sheet with ``iterparse``.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio import schema as S
from retentio.rules import DEFAULT_RULES, Rules

WORKBOOK_ROWS = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("sheet_name", T.StringType(), False),
    T.StructField("source_row", T.LongType(), False),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("numeric", T.ArrayType(T.BooleanType())),
])

# The decoder runs in Python workers; ship this module's code with the task so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

ROWS_PER_BATCH = 5000


class MissingSheetError(ValueError):
    """A workbook lacks a sheet the load requires."""


class MissingHeaderError(ValueError):
    """A sheet lacks a column the load requires."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = {}
    with z.open("xl/_rels/workbook.xml.rels") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_PKG_REL}Relationship":
                target = el.get("Target")
                rels[el.get("Id")] = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    out = []
    with z.open("xl/workbook.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_MAIN}sheet":
                out.append((el.get("name"), rels[el.get(f"{_REL}id")]))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_MAIN}si":
                out.append(_text(el))
                el.clear()
    return out


def _sheet_rows(z: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, list, list]]:
    """Rows with their numbers; cells and rows without a reference follow the one before them."""
    row = 0
    with z.open(part) as f:
        for _, el in iterparse(f):
            if el.tag != f"{_MAIN}row":
                continue
            row = int(el.get("r") or row + 1)
            cells: dict[int, tuple[str | None, bool]] = {}
            col = -1
            for c in el.iter(f"{_MAIN}c"):
                col = _column_index(_CELL_REF.match(c.get("r")).group(1)) if c.get("r") else col + 1
                kind = c.get("t")
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    cells[col] = (_text(c), False)
                elif kind == "s":
                    cells[col] = (strings[int(v.text)], False)
                elif v is None:
                    continue
                else:
                    cells[col] = (v.text, kind in (None, "n"))
            width = max(cells) + 1 if cells else 0
            yield (row, [cells.get(i, (None, False))[0] for i in range(width)],
                   [cells.get(i, (None, False))[1] for i in range(width)])
            el.clear()


def decode_workbook(path: str, content: bytes, required: dict[str, tuple[str, ...]] | None = None) -> Iterator[tuple]:
    """Every row of every sheet of one workbook as (file, sheet, row, cells, numeric flags).

    ``required`` maps each sheet that must be there to the header keys that its first row must hold.
    """
    required = required or {}
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        parts = _sheet_parts(z)
        for sheet in required:
            if sheet not in [name for name, _ in parts]:
                raise MissingSheetError(f"{path}: no sheet named {sheet!r}")
        strings = _shared_strings(z)
        for name, part in parts:
            missing = set(required.get(name, ()))
            for row, cells, numeric in _sheet_rows(z, part, strings):
                if row == 1:
                    missing -= {(c or "").lower().replace(" ", "_") for c in cells}
                if missing:
                    break
                yield path, name, row, cells, numeric
            if missing:
                raise MissingHeaderError(f"{path}: sheet {name!r} lacks the columns {sorted(missing)}")


def _relative(path: str, folder: str) -> str:
    """A listed file path relative to the scanned folder (scheme and slashes normalized)."""
    def plain(p: str) -> str:
        return re.sub(r"^/+", "/", re.sub(r"^[a-z]+:", "", p))
    root = plain(folder).rstrip("/") + "/"
    p = plain(path)
    return p[len(root):] if p.startswith(root) else path


def scan_workbooks(spark: SparkSession, folder: str, required: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Sheet rows of every ``.xlsx`` workbook under ``folder``; file names relative to the folder.

    A workbook without a sheet of ``required``, or without a header key listed for it, fails the scan.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
                  .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.name for f in WORKBOOK_ROWS.fields]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = decode_workbook(_relative(path, folder), bytes(content), required)
                while part := list(islice(rows, ROWS_PER_BATCH)):
                    yield pd.DataFrame(part, columns=names)

    return files.mapInPandas(decode, WORKBOOK_ROWS)


def main_feed_rows(scanned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Main-sheet rows below the header, twenty cells by position, with the three date-cell flags."""
    rows = scanned.filter((F.col("sheet_name") == rules.main_sheet) & (F.col("source_row") > 1))
    cell = [F.try_element_at("cells", F.lit(i + 1)).alias(c) for i, c in enumerate(S.MAIN_FEED_CELLS)]
    flags = [F.coalesce(F.try_element_at("numeric", F.lit(S.MAIN_FEED_CELLS.index(src) + 1)), F.lit(False)).alias(name)
             for name, src in (("executed_is_number", "executed_raw"), ("base_is_number", "base_raw"),
                               ("sold_is_number", "sold_on_raw"))]
    return rows.select("source_file", "source_row", *cell, *flags)


def header_rows(scanned: DataFrame) -> DataFrame:
    """The header cells (row 1) of every sheet, one row per position."""
    heads = scanned.filter(F.col("source_row") == 1)
    return heads.select("source_file", "sheet_name", F.posexplode("cells").alias("pos", "header")).select(
        "source_file", "sheet_name", (F.col("pos") + 1).cast("int").alias("position"), "header")


def header_key(header) -> F.Column:
    """Header text as a column name: lower-cased, spaces as underscores."""
    return F.translate(F.lower(header), " ", "_")


def named_rows(scanned: DataFrame, sheet: str, columns: tuple[str, ...]) -> DataFrame:
    """Rows of a header-named sheet: one column per wanted header key, NULL when the header is absent.

    A column without a header is left out; of columns with the same header the first counts.
    """
    heads = (header_rows(scanned).filter((F.col("sheet_name") == sheet) & (F.trim("header") != ""))
             .groupBy("source_file", header_key("header").alias("_key")).agg(F.min("position").alias("_position"))
             .groupBy("source_file").agg(F.map_from_entries(F.collect_list(F.struct("_key", "_position"))).alias("_where")))
    rows = scanned.filter((F.col("sheet_name") == sheet) & (F.col("source_row") > 1))
    joined = rows.join(heads, "source_file", "left")
    return joined.select("source_file", "source_row", *[
        F.try_element_at("cells", F.try_element_at("_where", F.lit(c))).alias(c) for c in columns])
