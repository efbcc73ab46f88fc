"""Run a reference SQL statement in DuckDB over the Parquet tables of a folder."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from flightlake import sql as S

TABLES = ["flight_events", "silver_flights", "contract_fields", "ontime_csv", "workflow_runs"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def reference_rows(root: str, name: str) -> list[tuple]:
    return rows(duck(root).execute(S.reference_sql(name)).fetchall())
