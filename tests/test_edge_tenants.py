"""Tenants at the edges: findings without devices, copies of one row.

Tables are written to a scratch folder from made-up rows; columns a row
leaves out are null.
"""

from __future__ import annotations

import datetime as dt
import os

from compare import rows_of

from fleetrecon.plans import advisories, lookups
from fleetrecon.sources.tables import TABLE_SCHEMAS

WHEN = dt.datetime(2026, 1, 1)


def write_tables(spark, folder, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = TABLE_SCHEMAS[name]
        names = [c.strip().split(" ")[0] for c in schema.split(",")]
        data = [tuple(r.get(n, WHEN if n == "fetchedAt" else None) for n in names) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_exposure_keeps_tenant_whose_findings_name_no_device(spark, scratch):
    base = write_tables(spark, scratch, {
        "hardware": [{"customerId": 1, "seq": 1, "hwInstanceId": 1, "neInstanceId": 10}],
        "advisories": [
            {"customerId": 1, "seq": 1, "neInstanceId": 10, "securityAdvisoryInstanceId": 5},
            {"customerId": 2, "seq": 1, "neInstanceId": None, "securityAdvisoryInstanceId": 5}],
        "advisory_bulletins": [{"securityAdvisoryInstanceId": 5, "seq": 1,
                                "securityImpactRating": "Critical"}],
    })
    got = rows_of(advisories.customer_advisory_exposure(spark, base))
    assert got == {(1, 1, 1, 1, 1, 1): 1, (2, 0, 0, 0, 0, 0): 1}


def test_copies_of_a_row_count_as_rows_but_not_as_arrivals(spark, scratch):
    copy = {"customerId": 1, "seq": 3, "neInstanceId": 10, "hostname": "h"}
    base = write_tables(spark, scratch, {
        "network_elements": [copy, copy, copy,
                             {"customerId": 1, "seq": 4, "neInstanceId": 10, "hostname": "late"}],
    })
    first = lookups.first_network_element(spark, base).select("neInstanceId", "seq", "hostname")
    assert rows_of(first) == {(10, 3, "h"): 1}
