"""The physical plans stay in the JVM, prune columns and push filters to the scan."""

from __future__ import annotations

import re

import pytest
from compare import data_dir

from fleetrecon.plans import lookups, page_reports, profiles, reports

PYTHON_OR_PAIRS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.full_report, reports.bridged_report,
                                 page_reports.full_report_from_pages])
def test_reports_have_no_python_or_pair_joins(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for op in PYTHON_OR_PAIRS:
        assert op not in text
    # every window is partitioned by a key: "Window [fns], [partition keys], [order]"
    windows = re.findall(r"\bWindow \[.*?\], \[(.*?)\], \[", text)
    assert all(keys.strip() for keys in windows), windows


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(reports.full_report(spark, data_dir("sf0.001")))
    hardware_scans = [line for line in text.splitlines()
                      if "FileScan parquet" in line and "hardware.parquet" in line]
    assert hardware_scans
    for line in hardware_scans:
        assert "itemDescription" not in line and "ldosDate" not in line and "fetchedAt" not in line


def test_tenant_filter_reaches_the_scan(spark):
    text = plan_text(profiles.feed_select(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(customerId,100000007\)", text)


def test_keep_first_limits_before_the_shuffle(spark):
    df = lookups.first_network_element(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
