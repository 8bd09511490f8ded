"""Every query with an independent SQL statement returns the same rows as DuckDB
running that statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from strata import queries
from strata.oracle import ORACLE_SQL

RAW_TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2", "extract_lines",
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _order(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_order)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = getattr(queries, name)(spark, folder)
    expected = _duck(folder).execute(ORACLE_SQL[name])
    assert [d[0] for d in expected.description] == got.columns
    assert _sorted(got.collect()) == _sorted(expected.fetchall())
