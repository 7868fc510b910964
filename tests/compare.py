"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("article_lines", "article_manifest", "labeled_texts", "labeled_arrivals", "stopword_lists", "job_requests")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else "", v if isinstance(v, (int, float)) else 0) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows (floats within `rel`)."""
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    want_pdf = duckdb_result(sql, data_dir)
    assert list(want_pdf.columns) == cols, (list(want_pdf.columns), cols)
    want = rows_of(want_pdf, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} sql {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert _close(g, w, rel), f"first difference: spark {g!r} sql {w!r}"
    return len(got)
