"""Sources and sinks: folders of files, Parquet tables, JDBC tables and report exports.

Periods and flows are folder partitions, so a rerun for one period replaces only
that period (dynamic partition overwrite) and readers prune partitions by filter.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_name_col():
    """Base name of the file each row was read from."""
    return F.col("_metadata.file_name")


def name_matches(include: Iterable[str] = (), exclude: Iterable[str] = ()):
    """The lower-cased file name holds every include token and no exclude token."""
    name = F.lower(file_name_col())
    cond = F.lit(True)
    for tok in include:
        cond = cond & name.contains(tok.lower())
    for tok in exclude:
        cond = cond & ~name.contains(tok.lower())
    return cond


def scan_matching_files(spark: SparkSession, path: str, fmt: str = "parquet",
                        include: Iterable[str] = (), exclude: Iterable[str] = ("~$",),
                        schema: StructType | str | None = None, **options) -> DataFrame:
    """Rows of the files under ``path`` whose name matches the tokens, with a
    ``source_file`` column."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return (df.filter(name_matches(include, exclude))
            .withColumn("source_file", file_name_col()))


def scan_with_file_date(spark: SparkSession, path: str, regex: str, date_format: str,
                        fmt: str = "parquet", **options) -> DataFrame:
    """Stack a folder and tag each row with its file name and the date in that name."""
    df = spark.read.format(fmt).options(**options).load(path)
    name = file_name_col()
    return (df.withColumn("source_file", name)
            .withColumn("file_date", F.try_to_date(F.regexp_extract(name, regex, 1), date_format)))


def scan_delimited(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8",
                   schema: StructType | str | None = None, multi_line: bool = False) -> DataFrame:
    """Delimited text with a header; all columns are text unless a schema is given.

    Numbers with decimal commas are converted afterwards with the column helpers.
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("encoding", encoding).option("multiLine", str(multi_line).lower())
              .option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_database(spark: SparkSession, url: str, table: str, date_col: str | None = None,
                  start: str | None = None, end: str | None = None,
                  partition_col: str | None = None, bounds: tuple | None = None,
                  partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """A date-bounded slice of a database table; the range is pushed to the database.

    With ``partition_col`` and ``bounds`` the read is split over ``partitions``
    parallel connections.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_col and bounds:
        reader = (reader.option("partitionColumn", partition_col)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    if date_col and start:
        df = df.filter(F.col(date_col) >= F.lit(start).cast("date"))
    if date_col and end:
        df = df.filter(F.col(date_col) <= F.lit(end).cast("date"))
    return df


def header_key(name: str | None) -> str:
    """Matching key of a column header: trimmed and lower case."""
    return (name or "").strip().lower()


def harmonize_headers(df: DataFrame, columns: Iterable[str],
                      aliases: dict[str, str] | None = None) -> DataFrame:
    """Columns renamed to canonical names, in the order of ``columns``.

    A header matches a canonical name, or an alias of it, after trimming and case
    folding; the first of several headers that map to one name wins (files often
    repeat a header), unknown headers are dropped and missing names read NULL. The
    match works on positions, so headers that Spark would find ambiguous (repeated
    or differing only in case or blanks) are handled too. Only names change: no
    data moves.
    """
    columns = list(columns)
    lookup = {header_key(k): v for k, v in (aliases or {}).items()}
    lookup.update({header_key(c): c for c in columns})
    first: dict[str, int] = {}
    for i, name in enumerate(df.columns):
        canon = lookup.get(header_key(name))
        if canon is not None and canon not in first:
            first[canon] = i
    positional = df.toDF(*[f"_h{i}" for i in range(len(df.columns))])
    return positional.select(*[
        F.col(f"_h{first[c]}").alias(c) if c in first else F.lit(None).cast("string").alias(c)
        for c in columns])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; missing columns are NULL."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_table(df: DataFrame, target: str, schema: StructType | None = None,
                 partition_by: Iterable[str] = ()) -> None:
    """Append rows to a Parquet table, cast to the declared column types."""
    out = conform(df, schema) if schema is not None else df
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def replace_table(df: DataFrame, target: str) -> None:
    """Replace a Parquet table as a whole."""
    df.write.mode("overwrite").parquet(target)


def write_by_period(df: DataFrame, target: str, period_cols: Iterable[str]) -> None:
    """One dataset per period; a rerun replaces only the periods present in ``df``.

    Rows are rebalanced on the period columns before the write: adaptive execution
    merges small periods into one task and splits a period that holds a large share
    of the rows over several tasks, so the file count stays near the data size
    divided by the advisory partition size plus the number of periods, and no period
    is written by a single overloaded task.
    """
    cols = list(period_cols)
    (df.hint("rebalance", *cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(target))


def store_by_period(df: DataFrame, target: str, period: str) -> DataFrame:
    """Write ``df`` by ``period`` and return the whole stored table, in the columns of ``df``.

    Periods stored by earlier runs stay, unless ``df`` has rows of them.
    """
    # A partitioned write of no rows leaves no folder to read; an empty file makes one.
    df.limit(0).drop(period).write.mode("append").parquet(
        os.path.join(target, f"{period}=__HIVE_DEFAULT_PARTITION__"))
    write_by_period(df, target, [period])
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def snapshot_table(source: DataFrame, target: str, drop: Iterable[str] = ("valid_time",)) -> None:
    """Replace the comparison table with a copy of ``source`` without some columns."""
    replace_table(source.drop(*drop), target)


def export_report(tables: dict[str, DataFrame], target: str, sep: str = ";",
                  encoding: str = "UTF-8") -> dict[str, str]:
    """Write named result tables together, one delimited text folder each.

    Returns the folder of each table.
    """
    out = {}
    for name, df in tables.items():
        path = os.path.join(target, name)
        (df.write.mode("overwrite").option("header", "true").option("sep", sep)
         .option("encoding", encoding).csv(path))
        out[name] = path
    return out


def archive_raw_feed(raw: DataFrame, target: str, date_col: str = "load_date") -> None:
    """Keep each day's raw payloads as they came, stored by load date; a rerun for a
    date replaces only that date."""
    write_by_period(raw, target, [date_col])


def evolve_table(spark: SparkSession, target: str, column: str, dtype: str) -> DataFrame:
    """Read a Parquet table with a nullable column added; old rows read NULL.

    New files written with the column are merged with old ones on read.
    """
    df = spark.read.option("mergeSchema", "true").parquet(target)
    if column not in df.columns:
        df = df.withColumn(column, F.lit(None).cast(dtype))
    return df
