"""Compare a Spark result with the rows DuckDB returns for the same question, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["account_orders", "accounts", "account_snapshots", "missions", "experiment_ledger", "recipe_texts",
          "run_log", "class_scores", "value_predictions", "calendar_days", "documents", "labels", "embeddings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, cols, rows, rel=1e-6, abs_=1e-9, sort_cols=None):
    """Rows equal as multisets on the expected columns, floats within tolerance."""
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    exp = [tuple(_norm(x) for x in r) for r in rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    # sort on non-float columns first so that float noise does not reorder rows
    idx = sort_cols if sort_cols is not None else [
        i for i in range(len(cols)) if not any(isinstance(r[i], float) for r in exp + got)]
    key = (lambda r: _key([r[i] for i in idx] + [round(x, 6) if isinstance(x, float) else x
                                                   for j, x in enumerate(r) if j not in idx]))
    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), f"\n got {g}\n exp {e}"
