"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["compounds", "catalog_changes", "smiles_intake", "probes", "requests", "agent_log",
          "thread_messages", "memory_ops", "memory_queries", "incidence", "trials"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, ndigits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, ndigits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, ndigits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, ndigits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), ndigits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(spark_df, sql: str, data_dir: str, ndigits: int = 6, cols=None):
    dcols, drows = duck_rows(sql, data_dir)
    cols = cols or spark_df.columns
    assert set(cols) <= set(dcols), (cols, dcols)
    idx = [dcols.index(c) for c in cols]
    expect = sorted((tuple(_norm(r[i], ndigits) for i in idx) for r in drows), key=repr)
    got = sorted((tuple(_norm(v, ndigits) for v in r) for r in spark_rows(spark_df, cols)),
                 key=repr)
    assert len(got) == len(expect), (len(got), len(expect))
    bad = [(g, e) for g, e in zip(got, expect) if not _close(g, e)]
    assert not bad, bad[:5]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
