"""Order-free comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["fix_lines", "quote_ticks", "snapshot_requests", "instruments", "feeds"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, columns: list[str] | None = None) -> None:
    cols, expected = duck_rows(data_dir, sql)
    columns = columns or cols
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    order = [cols.index(c) for c in columns]
    want = [tuple(_norm(row[i]) for i in order) for row in expected]
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), f"rows: spark {len(got)} vs reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"spark {g} != reference {w}"
