"""Compare a Spark result with plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("net_events", "signal_feed", "detection_rules", "allow_list", "asset_inventory",
          "address_leases", "entra_signins", "okta_events", "vpn_logins", "ad_logons")


def duck(root: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, 0.0 if isinstance(v, float) else v) if not isinstance(v, float) else (False, 0.0)
                 for v in row)


def assert_same(spark_df, root: Path, sql: str, rel: float = 1e-9) -> int:
    """Assert equal columns and equal multisets of rows; floats within ``rel``."""
    cols, expected = duck(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=lambda r: repr(_sort_key(r)))
    expected.sort(key=lambda r: repr(_sort_key(r)))
    for g, e in zip(got, expected):
        for a, b, c in zip(g, e, cols):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, g, e)
            else:
                assert a == b, (c, g, e)
    return len(got)
