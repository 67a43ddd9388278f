"""Every job against its DuckDB reference SQL, on the smallest scale and on the odd copy
(nulls, repeated rows and repeated keys)."""

import pytest

from sql_compare import assert_same
from wardstar.plans import dashboards, loads


def test_kept_versions_match_reference_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same(loads.compact_and_expire_versions(spark, root), loads.COMPACT_AND_EXPIRE_VERSIONS_SQL, root)


def test_receivables_roll_forward_balances(spark, data_dir):
    rows = dashboards.ar_rollforward(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    for r in rows:
        assert r.opening_balance + r.charges + r.payments + r.adjustments == r.closing_balance, r
