"""Compare a Spark query's rows with DuckDB running the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

FLOAT_TOLERANCE = 1e-6

# DuckDB result types and the Spark types that hold the same values.
SPARK_TYPE = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
}


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple], list[str]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    types = [SPARK_TYPE.get(str(t), "decimal" if str(t).startswith("DECIMAL") else str(t)) for t in rel.types]
    return rel.columns, [tuple(r) for r in rel.fetchall()], types


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        elif isinstance(v, (int,)):
            out.append((1, f"{float(v):.4f}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=FLOAT_TOLERANCE, abs_tol=FLOAT_TOLERANCE)
    return a == b


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between the Spark result and the reference SQL; empty when they agree."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows, d_types = duckdb_rows(data_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    s_types = ["decimal" if t.startswith("decimal") else t for _, t in spark_df.dtypes]
    if s_types != d_types:
        problems.append(f"types differ: {s_types} vs {d_types}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: {len(s_rows)} vs {len(d_rows)}")
        return problems
    for s, d in zip(sorted(s_rows, key=_key), sorted(d_rows, key=_key)):
        if not all(_same(a, b) for a, b in zip(s, d)):
            problems.append(f"row differs: {s} vs {d}")
            if len(problems) > 5:
                break
    return problems
