"""Spreadsheet (XLSX) folders read as one table, decoded on the executors.

Spark has no spreadsheet source, so the files are read with the ``binaryFile``
source and each file's first sheet is decoded inside ``mapInPandas`` with the
standard library (``zipfile`` and ``xml.etree``): shared and inline strings,
numbers and booleans; dates stay as the sheet's serial numbers, as text. Each file
is one task's work and the files spread over the cluster.

Headers are matched to canonical column names through an alias table (trimmed,
case-insensitive); the first of repeated headers wins and unknown headers are
dropped. A file that cannot be decoded gives one row carrying its name and the
error, so a bad file never stops the load.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    try:
        wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(_REL_NS)
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    except (KeyError, AttributeError):
        pass
    if "xl/worksheets/sheet1.xml" in names:
        return "xl/worksheets/sheet1.xml"
    raise ValueError("workbook has no sheet")


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Cell values of the first sheet as text, row by row (skipped cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
    rows: list[list[str | None]] = []
    for row in sheet.iter("{%s}row" % _NS["m"]):
        values: dict[int, str | None] = {}
        for pos, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            col = _column_index(ref) if ref else pos
            kind = cell.get("t", "n")
            v = cell.find("m:v", _NS)
            if kind == "s" and v is not None:
                values[col] = shared[int(v.text)]
            elif kind == "inlineStr":
                is_node = cell.find("m:is", _NS)
                values[col] = _text_of(is_node) if is_node is not None else None
            elif kind == "b" and v is not None:
                values[col] = "TRUE" if v.text == "1" else "FALSE"
            else:
                values[col] = v.text if v is not None else None
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _normalize_header(h: str | None) -> str:
    return (h or "").strip().lower()


def decode_workbooks(batches: Iterator[pd.DataFrame], columns: list[str],
                     aliases: dict[str, str]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: binaryFile rows in, one row per sheet row out."""
    lookup = {_normalize_header(k): v for k, v in aliases.items()}
    lookup.update({_normalize_header(c): c for c in columns})
    out_cols = ["source_file", "row_number", *columns, "load_error"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            records = []
            try:
                rows = read_first_sheet(bytes(content))
                positions: dict[str, int] = {}
                for i, h in enumerate(rows[0] if rows else []):
                    canon = lookup.get(_normalize_header(h))
                    if canon is not None and canon not in positions:
                        positions[canon] = i
                for n, row in enumerate(rows[1:], start=1):
                    rec = {"source_file": name, "row_number": n, "load_error": None}
                    for c in columns:
                        i = positions.get(c)
                        rec[c] = row[i] if i is not None and i < len(row) else None
                    records.append(rec)
            except Exception as exc:
                rec = {"source_file": name, "row_number": None, "load_error": f"{type(exc).__name__}: {exc}"}
                rec.update({c: None for c in columns})
                records = [rec]
            yield pd.DataFrame.from_records(records, columns=out_cols)


def read_workbooks(spark: SparkSession, path: str, columns: Iterable[str],
                   aliases: dict[str, str] | None = None, glob: str = "*.xlsx",
                   skip_prefix: str = "~$") -> DataFrame:
    """All rows of the first sheet of every workbook under ``path``, as text.

    Returns ``source_file``, ``row_number``, the requested columns and
    ``load_error`` (set, with no values, on the one row of a file that failed).
    Office lock files (``~$...``) are skipped.
    """
    columns = list(columns)
    aliases = dict(aliases or {})
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true").load(path)
           .filter(~F.element_at(F.split("path", "/"), -1).startswith(skip_prefix))
           .select("path", "content"))
    schema = ("source_file string, row_number int, "
              + ", ".join(f"`{c}` string" for c in columns) + ", load_error string")

    def decode(batches):
        return decode_workbooks(batches, columns, aliases)

    return raw.mapInPandas(decode, schema)


def ingest_workbooks(spark: SparkSession, path: str, columns: Iterable[str],
                     aliases: dict[str, str] | None = None) -> DataFrame:
    """Rows of every readable workbook (files that failed are left out)."""
    rows = read_workbooks(spark, path, columns, aliases)
    return rows.filter(F.col("load_error").isNull()).drop("load_error")


def scan_skipping_bad_files(spark: SparkSession, path: str, columns: Iterable[str],
                            aliases: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, errors): the rows of readable files, and one row per failed file."""
    rows = read_workbooks(spark, path, columns, aliases)
    good = rows.filter(F.col("load_error").isNull()).drop("load_error")
    bad = rows.filter(F.col("load_error").isNotNull()).select("source_file", "load_error")
    return good, bad
