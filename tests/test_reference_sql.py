"""Each job with reference SQL matches DuckDB over the same tables."""

import os

import duckdb
import pytest

from alphaloom.plans.sql import reference_sql

from helpers import canon, close_rows, job

TABLES = ["stock_panel", "market_monthly", "factor_list", "company_pages", "filing_feed", "filing_docs", "tone_lexicon"]
SQL = reference_sql()


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = job(name)(spark, data_dir)
    got = canon([tuple(r) for r in df.collect()], digits=6)
    con = _duck(data_dir)
    want = canon(con.execute(SQL[name]).fetchall(), digits=6)
    assert len(got) == len(want)
    close_rows(got, want, rel=1e-6, abs_tol=1e-9)
