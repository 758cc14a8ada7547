"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import datetime
import decimal
import json
import os

import duckdb


def _canon(v):
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _canon(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_canon(x) for x in v]
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def duck_rows(root, sql):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def rows_of(df):
    return [_canon(r.asDict(recursive=True)) for r in df.collect()]


def same_rows(df, root, sql):
    """(equal, spark multiset, duckdb multiset) with rows as sorted JSON text."""
    cols, drows = duck_rows(root, sql)
    assert cols == df.columns, (cols, df.columns)
    key = lambda r: json.dumps(r, sort_keys=True, default=str)
    a = sorted(map(key, rows_of(df)))
    b = sorted(key(_canon(r)) for r in drows)
    return a == b, a, b
