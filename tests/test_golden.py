"""A five-item inventory whose reports were worked out by hand.

All ids, serials, names and contract numbers below are made up for the test.
"""

from __future__ import annotations

import pytest

from fleetrecon.plans.reports import bridged_report_rows, full_report_rows

HW = ("customerId bigint, seq bigint, hwInstanceId bigint, neInstanceId bigint, "
      "serialNumber string, productId string, basePid string, productDescription string, "
      "itemDescription string, productFamily string, productType string, ldosDate string, "
      "eosmDate string")
NE = ("customerId bigint, seq bigint, neInstanceId bigint, ipAddress string, hostname string, "
      "sysName string, swType string, swVersion string, collectorId string, sysLocation string")
CO = ("customerId bigint, seq bigint, neInstanceId bigint, serialNumber string, "
      "contractNumber string, coverageEndDate string, coverageStatus string, "
      "serviceLevel string, serviceProgram string")
SA = "customerId bigint, seq bigint, neInstanceId bigint, securityAdvisoryInstanceId bigint"
SAB = "securityAdvisoryInstanceId bigint, seq bigint, securityImpactRating string"
EN = "customerId bigint, seq bigint, hwInstanceId bigint, hwEolInstanceId bigint"
EB = ("hwEolInstanceId bigint, seq bigint, lastDateOfSupport string, "
      "eoSwMaintenanceReleasesDate string")
T = 1  # one tenant


def _hw(seq, hw, ne, sn, pid, base):
    return (T, seq, hw, ne, sn, pid, base, None, None, None, None, None, None)


def _ne(seq, ne, host, sys_name):
    return (T, seq, ne, None, host, sys_name, None, None, None, None)


def _co(seq, ne, sn, contract):
    return (T, seq, ne, sn, contract, None, None, None, None)


@pytest.fixture()
def feeds(spark):
    hardware = spark.createDataFrame([
        _hw(1, 1, 10, "A", "P1", "B1"), _hw(2, 2, 10, "B", None, "B2"),
        _hw(3, 3, 20, "C", "P3", "B3"), _hw(4, 4, None, "D", "P4", "B4"),
        _hw(5, 5, 30, None, "P5", "B5")], HW)
    elements = spark.createDataFrame([
        _ne(1, 10, "edge-1", "sys-10"), _ne(2, 10, "edge-dup", "sys-dup"),
        _ne(3, 20, "", "sys-20"), _ne(4, None, "ghost", "sys-null"),
        _ne(5, 40, None, "sys-40")], NE)
    coverage = spark.createDataFrame([
        _co(1, 10, "B", "K4"), _co(2, 10, "A", "K1"), _co(3, 10, "A", "K2"),
        _co(4, 20, "C", "K3"), _co(5, 40, "C", "K5"), _co(6, None, None, "K0")], CO)
    advisories = spark.createDataFrame([
        (T, 1, 10, 100), (T, 2, 10, 101), (T, 3, 10, 999), (T, 4, 20, 101), (T, 5, None, 100)],
        SA)
    bulletins = spark.createDataFrame([(100, 1, "Critical"), (100, 2, "Critical"),
                                       (101, 3, "High")], SAB)
    notices = spark.createDataFrame([(T, 1, 1, 7), (T, 2, 3, 9), (T, 3, 3, 7)], EN)
    eol = spark.createDataFrame([(7, 1, "2030-01-31", "2028-06-30")], EB)
    return hardware, elements, coverage, advisories, bulletins, notices, eol


def test_full_report(feeds):
    rows = full_report_rows(*feeds).select(
        "Serial_Number", "Name", "Product_ID", "Advisories", "Critical_Security_Advisories",
        "Contract_Number", "Last_Date_of_Support").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("A", "edge-1", "P1", 4, 2, "K1", "2030-01-31"),
        ("B", "edge-1", None, 4, 2, "K4", None),
        ("C", "sys-20", "P3", 1, 0, "K3", None),
        ("D", "ghost", "P4", None, None, None, None),
        (None, None, "P5", None, None, "K0", None)], key=str)


def test_bridged_report(feeds):
    hardware, elements, coverage = feeds[:3]
    rows = bridged_report_rows(hardware, elements, coverage).select(
        "Serial_Number", "Name", "Product_ID", "Contract_Number").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("A", "edge-1", "B1", "K1"), ("B", None, "B2", "K4"), ("C", "sys-20", "B3", "K3"),
        ("C", "sys-40", "B3", "K3"), ("D", None, "B4", None), (None, None, "B5", "K0")],
        key=str)


def test_report_shape_and_one_row_per_item(feeds):
    report = full_report_rows(*feeds)
    assert len(report.columns) == 28
    assert report.count() == feeds[0].count()
    # results do not depend on how the input is partitioned
    shuffled = [f.repartition(3) for f in feeds]
    assert sorted(map(tuple, full_report_rows(*shuffled).collect()), key=str) == \
        sorted(map(tuple, report.collect()), key=str)


def test_empty_catalog_keeps_totals(spark, feeds):
    hardware, elements, coverage, advisories, bulletins, notices, eol = feeds
    empty = spark.createDataFrame([], SAB)
    rows = {r["Serial_Number"]: r for r in
            full_report_rows(hardware, elements, coverage, advisories, empty, notices, eol)
            .collect()}
    assert rows["A"]["Advisories"] == 3 and rows["A"]["Critical_Security_Advisories"] == 0
    assert rows["C"]["Advisories"] == 1


def test_product_id_falls_back_by_column_not_value(feeds):
    hardware, *rest = feeds
    without_pid = hardware.drop("productId")
    rows = full_report_rows(without_pid, *rest).select("Serial_Number", "Product_ID").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("A", "B1"), ("B", "B2"), ("C", "B3"), ("D", "B4"), (None, "B5")], key=str)
    # with the column present, item B's null productId stays null
    rows = dict(map(tuple, full_report_rows(*feeds).select("Serial_Number", "Product_ID")
                    .collect()))
    assert rows["B"] is None
    # the bridged report prefers basePid and falls back to productId by column
    elements, coverage = rest[0], rest[1]
    bridged = bridged_report_rows(hardware.drop("basePid"), elements, coverage)
    assert {r["Product_ID"] for r in bridged.collect()} == {"P1", None, "P3", "P4", "P5"}
