"""Log selection, feeds, quality checks, refreshes and behaviour jobs against independent SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from vaultline import jobs
from vaultline.operators import equivalent_sql as ref

CASES = [
    "log_select", "nonempty_tables", "log_landing_audit", "cdc_replicate", "change_feed_audit",
    "reconcile_counts", "reconcile_sample", "block_gaps", "source_freshness", "event_table_retype",
    "user_daily_positions", "user_cohort_retention", "flow_concentration", "vault_share_price",
    "staging_coverage", "daily_summary_incremental", "daily_summary_upsert",
]


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, duck, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    expected = duck.sql(getattr(ref, f"{name.upper()}_SQL"))
    assert list(df.columns) == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall())
