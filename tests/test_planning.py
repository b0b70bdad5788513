"""Planning lists at their edges, on made-up rows."""

from __future__ import annotations

from compare import rows_of
from test_edge_tenants import write_tables

from fleetrecon.plans import planning


def test_only_texts_that_start_with_a_valid_day_are_dates(spark):
    texts = ["2026-12-31", "2026-12-31T10:00", "2026-02-30", "2026-2-3", " 2026-12-31", "2026-12-3", "soon", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    days = [r[0] for r in rows.select(planning.leading_day(rows["t"]).cast("string")).collect()]
    assert days == ["2026-12-31", "2026-12-31"] + [None] * 7


def test_idle_contracts_and_who_else_has_the_serial(spark, scratch):
    line = {"customerId": 1, "contractNumber": "c", "coverageEndDate": "2027-01-01"}
    base = write_tables(spark, scratch, {
        "hardware": [{"customerId": c, "seq": i, "hwInstanceId": i, "serialNumber": s}
                     for i, (c, s) in enumerate([(1, "own"), (1, None), (2, "moved"), (2, "moved"), (3, "moved")])],
        "coverage": [line | {"seq": 1, "serialNumber": "own"}, line | {"seq": 2, "serialNumber": "moved"},
                     line | {"seq": 2, "serialNumber": "moved"}, line | {"seq": 3, "serialNumber": "gone"},
                     line | {"seq": 4, "serialNumber": ""}, line | {"seq": 5},
                     line | {"seq": 6, "serialNumber": "gone", "coverageEndDate": "2026-12-31"},
                     line | {"customerId": 9, "seq": 7, "serialNumber": "gone"}],
    })
    got = planning.idle_coverage(spark, base).select("customerId", "seq", "days_left", "other_customers")
    assert rows_of(got) == {(1, 2, 0, 2): 1, (1, 3, 0, 0): 1}
    later = planning.idle_coverage(spark, base, "2027-01-02")
    assert later.count() == 0


def test_device_without_items_or_findings_has_empty_lists(spark, scratch):
    base = write_tables(spark, scratch, {
        "hardware": [{"customerId": 1, "seq": 1, "hwInstanceId": 1, "neInstanceId": 11}],
        "network_elements": [{"customerId": 1, "seq": 1, "neInstanceId": 10, "hostname": "", "sysName": "s"}]})
    row, = planning.device_dossier(spark, base).collect()
    assert (row.Name, row.items, row.advisories) == ("s", [], [])
