"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import datetime as dt

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records, columns, date_cols=()):
    out = []
    for r in records:
        row = []
        for c in columns:
            v = _norm(r[c])
            if c in date_cols and isinstance(v, dt.datetime):
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same_rows(spark_df, duck_rel, rel_tol=1e-6):
    columns = spark_df.columns
    got = _rows([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    ddf = duck_rel.df()
    assert list(ddf.columns) == columns, (list(ddf.columns), columns)
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    want = _rows(ddf.to_dict("records"), columns, date_cols)
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b, (c, g, w)
