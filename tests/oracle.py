"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with every Parquet table of ``base`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (bool, int)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [got.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _fine_key(row):
    """Rows equal on the rounded key are then ordered by their full values, so two
    rows that differ only past the sixth digit are paired the same way on both
    sides."""
    return (_key(row), [(0, 0.0) if v is None else (1, float(v)) if isinstance(v, (int, float))
                        else (2, str(v)) for v in row])


def assert_same_rows(left, right, rel: float = 1e-7, label: str = ""):
    assert len(left) == len(right), f"{label}: {len(left)} rows against {len(right)}"
    ls = sorted(left, key=_fine_key)
    rs = sorted(right, key=_fine_key)
    bad = [(a, b) for a, b in zip(ls, rs) if not all(_same(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[:3]}"


def compare_with_sql(spark_df, con, sql, label="", rel=1e-7):
    columns = spark_df.columns
    assert_same_rows(rows_of_spark(spark_df, columns), rows_of_duck(con, sql, columns), rel, label)
