"""Each job against its plain-SQL statement, run by DuckDB over the tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from epirank.plans import  records, reports
from epirank.plans import sql_equivalents as sql

TABLES = ("series_files", "series_rows", "payload_fetches", "dir_listing", "object_inventory", "arrival_notices")


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def sorted_rows(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=lambda r: [(v is None, str(v)) for v in r])


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize(
    "job,statement",
    [
        (reports.run_curated_rate_report, sql.CURATED_RATE_REPORT_SQL),
        (records.run_raw_rate_report, sql.RAW_RATE_REPORT_SQL),
        (records.run_stable_top_k, sql.STABLE_TOP_K_SQL),
    ],
    ids=["curated", "raw", "stable_top_k"],
)
def test_report_order_matches_sql(spark, data_root, job, statement):
    tables_dir = f"{data_root}/sf0.01"
    got = [tuple(normalise(v) for v in r) for r in job(spark, tables_dir).collect()]
    want = [tuple(normalise(v) for v in r) for r in duck(tables_dir).execute(statement).fetchall()]
    assert got == want
