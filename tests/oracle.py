"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ["customer_transactions", "customer_profiles", "products", "purchases", "feature_log",
          "customer_feature_snapshots", "training_spine"]


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat() + " 00:00:00"
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v.asDict().values())
    return v


def _key(row):
    """Floats come last, as two equal ones may differ in how they round."""
    return tuple((0, "") if v is None else (2, str(v)) for v in row if not isinstance(v, float)), tuple(round(v, 4) for v in row if isinstance(v, float))


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, data_dir: str, ordered: bool = False):
    """Rows equal as multisets (or in order), floats within 1e-9 relative."""
    got = [tuple(_canon(v) for v in r) for r in df.collect()]
    want = [tuple(_canon(v) for v in r) for r in run_sql(sql, data_dir)]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
