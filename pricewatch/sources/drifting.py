"""Folders of files whose layout drifted over time, read as one table.

Delimited files change their headers' spelling, order and columns. Stored Parquet files gain
and lose columns and change types. Both readers first look at the layouts alone, scan the
files of each distinct layout together, and name the files that they cannot use.
"""

from __future__ import annotations

import csv
import json
import re
from collections import defaultdict
from collections.abc import Iterable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewatch.sources.files import header_key

REJECTED = "source_file string, missing array<string>"
UNREADABLE = "source_file string, error string"
LOCK_FILE = "~$"


def file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _literal(path: str) -> str:
    """A path that Spark does not read as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def first_lines(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> dict[str, str]:
    """The first line of each file under ``folder``, by path.

    Office lock files and files of no length are left out. One row per file comes to the
    driver, as for any listing.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("encoding", encoding).text(folder)
             .select("value", "_metadata.file_path", "_metadata.file_block_start").filter("file_block_start = 0")
             .groupBy("file_path").agg(F.first("value").alias("line")))  # one task reads a file's first block, in order
    found = {unquote(r.file_path): r.line for r in lines.collect()}
    return {path: line for path, line in found.items() if not file_name(path).startswith(LOCK_FILE)}


def header_positions(line: str, columns: Iterable[str], aliases: dict[str, str], sep: str) -> tuple[dict[str, int], int]:
    """Where each known column stands in a header line, the first of equals, and the header's length."""
    names = {header_key(c): c for c in columns} | {header_key(a): c for a, c in aliases.items()}
    header = next(csv.reader([line.lstrip("﻿")], delimiter=sep), [])
    found: dict[str, int] = {}
    for place, name in enumerate(header):
        column = names.get(header_key(name))
        if column is not None:
            found.setdefault(column, place)
    return found, len(header)


def scan_drifting_text(spark: SparkSession, folder: str, columns: list[str], aliases: dict[str, str],
                       optional: Iterable[str] = (), sep: str = ";", encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """Stack delimited files whose headers drift: their rows, and the files that lack a column.

    The rows have ``columns`` as text, empty text as null, and ``source_file``. Headers match a
    column or one of its ``aliases`` whatever their case and outer blanks; of repeated ones the
    first counts, unknown ones are dropped. A file without an ``optional`` column reads null
    there; a file without any other is rejected whole, with the columns it lacks. Values may
    hold separators, quotes and line breaks.
    """
    layouts, rejected = defaultdict(list), []
    for path, line in first_lines(spark, folder, encoding).items():
        places, width = header_positions(line, columns, aliases, sep)
        missing = [c for c in columns if c not in places and c not in optional]
        if missing:
            rejected.append((file_name(path), missing))
        else:
            layouts[width, tuple(places.get(c) for c in columns)].append(_literal(path))

    rows = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*columns, "source_file"]))
    # Spark gives names as in a URL, where only a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    for (width, places), paths in layouts.items():
        read = (spark.read.schema(", ".join(f"_h{k} string" for k in range(width)))
                .options(header=True, enforceSchema=True, sep=sep, encoding=encoding, multiLine=True, quote='"', escape='"')
                .csv(paths))
        rows = rows.unionByName(read.select(
            *[(F.lit(None).cast("string") if k is None else F.nullif(F.col(f"_h{k}"), F.lit(""))).alias(c)
              for c, k in zip(columns, places)], name.alias("source_file")))
    return rows, spark.createDataFrame(rejected, REJECTED)


def in_period(day: Column, start: str | None, end: str | None) -> Column:
    """Whether a day lies between two dates, both included; no date means no limit."""
    within = F.lit(True)
    if start is not None:
        within &= day >= F.lit(start).cast("date")
    if end is not None:
        within &= day <= F.lit(end).cast("date")
    return within


def stack_ledgers(spark: SparkSession, folder: str, types: dict[str, str], day: str = "order_date", month: str = "month",
                  start: str | None = None, end: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stack ledgers stored by month, on the columns that all their files share.

    The rows have the shared columns in the order and types of ``types``, whatever type a file
    stores, and lie between ``start`` and ``end``, both included; months outside are not read.
    Layouts come from the files' footers. A file without a readable footer is named in the second
    table with its error; it costs no rows of others.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    layouts, unreadable = defaultdict(list), []
    for path in sorted(unquote(r.path) for r in listed.collect()):
        try:
            layouts[spark.read.parquet(_literal(path)).schema.json()].append(_literal(path))
        except PySparkException as error:
            unreadable.append((file_name(path), str(error)))
        except Py4JJavaError as error:  # how a footer that cannot be parsed is reported
            unreadable.append((file_name(path), error.java_exception.getMessage()))
    found = [set(StructType.fromJson(json.loads(layout)).names) for layout in layouts]
    shared = {name: kind for name, kind in types.items() if all(name in names for names in found)}

    rows = spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in shared.items()))
    for paths in layouts.values():
        read = spark.read.option("basePath", folder).parquet(*paths)
        if start is not None or end is not None:
            first = None if start is None else F.trunc(F.lit(start).cast("date"), "month")
            months = F.col(month).cast("date")
            read = read.filter((F.lit(True) if first is None else months >= first) & in_period(months, None, end))
            read = read.filter(in_period(F.col(day), start, end))
        rows = rows.unionByName(read.select(*[F.col(name).cast(kind) for name, kind in shared.items()]))
    return rows, spark.createDataFrame(unreadable, UNREADABLE)
