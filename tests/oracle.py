"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """Assert that ``spark_df`` and ``sql`` return the same multiset of rows (columns by name)."""
    dcols, drows = duck_rows(tables_dir, sql)
    scols = spark_df.columns
    assert [c for c in scols if c not in ignore] == [c for c in dcols if c not in ignore], (scols, dcols)
    keep = [i for i, c in enumerate(scols) if c not in ignore]
    dkeep = [dcols.index(scols[i]) for i in keep]
    srows = sorted((tuple(_norm(r[i]) for i in keep) for r in spark_df.collect()), key=_key)
    drows = sorted((tuple(_norm(r[i]) for i in dkeep) for r in drows), key=_key)
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    bad = [(a, b) for a, b in zip(srows, drows) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g.\n spark {bad[0][0]}\n sql   {bad[0][1]}"
