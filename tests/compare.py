"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((0, repr(v)))
    return out


def _as_date(v):
    v = _norm(v)
    return v[:10] if isinstance(v, str) else v


def rows_of(pdf, columns, date_cols=()):
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(_as_date(v) if c in date_cols else _norm(v) for c, v in zip(columns, rec)))
    return sorted(rows, key=_sort_key)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, base, sql, rel=1e-6):
    """Assert that Spark ``df`` and DuckDB ``sql`` over ``base`` hold the same rows."""
    expected = duckdb_frame(base, sql)
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    date_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "date"}
    g, e = rows_of(got, cols, date_cols), rows_of(expected, cols, date_cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
