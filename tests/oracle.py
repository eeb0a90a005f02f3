"""Compare a Spark result with DuckDB SQL over the same folder of Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_FOLDER = Path(__file__).resolve().parent.parent / "tessera" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _without_fractions(row: tuple) -> str:
    return repr([v for v in row if not isinstance(v, float)])


def _close(a: tuple, b: tuple) -> bool:
    """Equal but for the last digits of sums taken in another order."""
    both = zip(a, b, strict=True)
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-8) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in both)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(df: DataFrame, folder: str, sql: str) -> str | None:
    """None when equal as multisets with the same column names, else a short diff."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return None
    only_s, only_d = (sorted(x.elements(), key=_without_fractions) for x in (a - b, b - a))
    if len(only_s) == len(only_d) and all(map(_close, only_s, only_d)):
        return None
    only_s, only_d = only_s[:3], only_d[:3]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only spark {only_s}; only sql {only_d}"
