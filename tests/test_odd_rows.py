"""Every job with an SQL statement of it, on the small tables with nulls, repeats and odd values."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vaultline import jobs
from vaultline.operators import equivalent_sql as sql

NAMES = sorted(n[:-4].lower() for n in dir(sql) if n.endswith("_SQL") and hasattr(jobs, n[:-4].lower()))
ORDERED = {"vault_growth", "daily_volume_usdc", "daily_volume_weth", "top_users", "transaction_sizes"}


@pytest.fixture(scope="module")
def odd_duck():
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in Path(data_dir("odd")).glob("*.parquet"):
        con.sql(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_sql(spark, odd_duck, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    expected = odd_duck.sql(getattr(sql, f"{name.upper()}_SQL"))
    assert list(df.columns) == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall(), ordered=name in ORDERED)
