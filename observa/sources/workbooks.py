"""Workbook (xlsx) files decoded into sheet rows, one task per group of files.

An xlsx file is a zip of XML parts. The decoder reads cell values only: shared strings, inline
strings, formula results, numbers and booleans as their text; styles and formulas are ignored.
Each sheet row becomes ``(source, sheet, row_no, cells)`` where ``cells`` is an array of texts
placed by column letter (missing and empty cells are null) and ``row_no`` is the sheet's own row
number. A workbook cannot be split, so parallelism is per file.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

#: Rows leave the decoder in parts of this size, so a task holds the packed workbook but not its rows.
_ROWS_AT_ONCE = 5000
SHEET_ROWS_SCHEMA = "source string, sheet string, row_no long, cells array<string>"


def _column_index(ref: str) -> int:
    """1-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheet_targets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG}Relationship")}
    out = []
    for sheet in wb.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def _sheet_rows(zf: zipfile.ZipFile, part: str) -> Iterator[ET.Element]:
    """The rows of a sheet, read one after another; each is dropped before the next is read."""
    with zf.open(part) as stream:
        data = None
        for event, node in ET.iterparse(stream, ("start", "end")):
            if event == "start" and node.tag == f"{_MAIN}sheetData":
                data = node
            elif event == "end" and node.tag == f"{_MAIN}row":
                yield node
                data.clear()


def decode_workbook(content: bytes, sheets: Iterable[str] | None = None) -> Iterator[tuple[str, int, list]]:
    """Yield ``(sheet, row_no, cells)`` for the rows of a workbook's sheets (all, or the named)."""
    wanted = set(sheets) if sheets is not None else None
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        for name, part in _sheet_targets(zf):
            if wanted is not None and name not in wanted:
                continue
            number = 0
            for row in _sheet_rows(zf, part):
                number = int(row.get("r", number + 1))
                values: dict[int, str | None] = {}
                last = 0
                for c in row.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    col = _column_index(ref) if ref else last + 1
                    last = col
                    kind = c.get("t", "n")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        node = c.find(f"{_MAIN}is")
                        value = _text(node) if node is not None else None
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text.strip() == "1" else "FALSE"
                    else:
                        value = v.text
                    values[col] = value if value != "" else None
                width = max(values) if values else 0
                yield name, number, [values.get(i) for i in range(1, width + 1)]


def _decode_batches(batches, sheets: Sequence[str] | None, path_col: str, content_col: str):
    import pandas as pd

    for batch in batches:
        for path, content in zip(batch[path_col], batch[content_col]):
            rows = ((path, *row) for row in decode_workbook(content, sheets))
            while part := list(islice(rows, _ROWS_AT_ONCE)):
                yield pd.DataFrame(part, columns=["source", "sheet", "row_no", "cells"])


def decode_workbooks(files: DataFrame, sheets: Sequence[str] | None = None, path_col: str = "path",
                     content_col: str = "content") -> DataFrame:
    """Sheet rows of workbooks held as binary content, e.g. from ``binaryFile`` or an archive."""
    import observa
    from observa.session import ship_package

    ship_package(files.sparkSession, observa)
    wanted = list(sheets) if sheets is not None else None
    return files.select(path_col, content_col).mapInPandas(
        lambda it: _decode_batches(it, wanted, path_col, content_col), SHEET_ROWS_SCHEMA
    )


def scan_workbooks(spark: SparkSession, paths: str | Sequence[str], sheets: Sequence[str] | None = None,
                   glob: str = "*.xlsx", skip_lock_files: bool = True) -> DataFrame:
    """Sheet rows of every workbook under ``paths`` (recursively), lock files (``~$``) skipped."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(paths if isinstance(paths, str) else list(paths))
    )
    if skip_lock_files:
        files = files.filter(~F.substring_index("path", "/", -1).startswith("~"))
    return decode_workbooks(files, sheets)


def rows_as_records(rows: DataFrame, header_row: int = 1) -> DataFrame:
    """Bind each sheet's data rows to its header row by name: ``record`` maps a header name to
    the row's cell under it (the first such column if a name repeats). Header rows are small (one per sheet) and joined by broadcast."""
    from observa.operators.relational import bounded_broadcast

    headers = rows.filter(F.col("row_no") == header_row).select(
        "source", "sheet", F.col("cells").alias("_header")
    )
    data = rows.filter(F.col("row_no") > header_row).join(bounded_broadcast(headers), ["source", "sheet"])
    width = F.size("_header")
    padded = F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))), lambda i: F.try_element_at("cells", i))
    named = F.arrays_zip(F.col("_header").alias("k"), padded.alias("v"))
    kept = F.filter(named, lambda e, i: e["k"].isNotNull() & (F.array_position("_header", e["k"]) == i + 1))
    return data.select(
        "source", "sheet", "row_no",
        F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"]))).alias("record"),
    )


