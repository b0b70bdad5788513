"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import pytest
from compare import data_dir

from fleetrecon.plans.advisories import approx_advisory_quantiles
from fleetrecon.plans.profiles import approx_distinct_serials


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_serials_within_five_percent(spark, folder):
    path = os.path.join(data_dir(folder), "hardware.parquet")
    exact = dict(duckdb.sql(
        f"SELECT customerId, count(DISTINCT serialNumber) FROM '{path}' GROUP BY 1").fetchall())
    items = dict(duckdb.sql(f"SELECT customerId, count(*) FROM '{path}' GROUP BY 1").fetchall())
    for r in approx_distinct_serials(spark, data_dir(folder)).collect():
        want = exact[r["customerId"]]
        assert r["items"] == items[r["customerId"]]
        if want == 0:
            assert r["serials_estimate"] == 0
        else:
            assert abs(r["serials_estimate"] - want) <= 0.05 * want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, folder):
    path = os.path.join(data_dir(folder), "advisories.parquet")
    per_device = defaultdict(list)
    for cust, n in duckdb.sql(
            f"SELECT customerId, count(*) FROM '{path}' WHERE neInstanceId IS NOT NULL "
            "GROUP BY customerId, neInstanceId").fetchall():
        per_device[cust].append(n)
    rows = approx_advisory_quantiles(spark, data_dir(folder)).collect()
    assert {r["customerId"] for r in rows} == set(per_device)
    for r in rows:
        values = sorted(per_device[r["customerId"]])
        n = len(values)
        assert r["devices"] == n
        slack = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = max(1, math.ceil(p * n))
            allowed = {values[i - 1] for i in range(max(1, rank - slack),
                                                    min(n, rank + slack) + 1)}
            assert got in allowed, (p, got, rank, n)
