"""Spark jobs against their reference SQL on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from workweb.plans import queries as Q
from workweb.plans.oracle import ORACLE_FILES, oracle_queries

TABLES = (
    "bundles connections invitations positions education languages certifications "
    "saved_jobs skills company_follows profiles"
).split()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    got = sorted(tuple(_norm(x) for x in r) for r in getattr(Q, name)(spark, folder).collect())
    want = _duck(folder, oracle_queries()[name])
    assert got == want
