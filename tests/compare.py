"""Compare a Spark result with the same query in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "taxi_zones", "yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips",
    "landed_files", "topic_messages", "score_requests",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_equal(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    s = [tuple(_norm(v) for v in r) for r in spark_rows]
    d = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(s) != len(d):
        return False, f"row counts differ: spark {len(s)} duckdb {len(d)}"
    if not ordered:
        s = sorted(s, key=_key)
        d = sorted(d, key=_key)
    for i, (a, b) in enumerate(zip(s, d)):
        if len(a) != len(b) or not all(close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs:\n spark  {a}\n duckdb {b}"
    return True, "ok"


def check(df, data_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9):
    got = [tuple(r) for r in df.collect()]
    want = duck(data_dir).execute(sql).fetchall()
    ok, msg = rows_equal(got, want, ordered, rel)
    assert ok, msg
    return got


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
