"""Columns and feeds that were never stored: refused, replaced by another column, or left blank."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import data_dir, rows_of

from fleetrecon.plans import exports, reports
from fleetrecon.sources.tables import FEEDS, Feeds, read_table, table_path

WHEN = dt.datetime(2026, 5, 6)


def store(spark, folder, leave_out=(), drop=()):
    """The landed tables without some feeds, and the hardware without some columns."""
    for name in FEEDS:
        if name not in leave_out:
            df = read_table(spark, data_dir("sf0.001"), name)
            df.drop(*drop if name == "hardware" else ()).write.parquet(table_path(folder, name))
    return folder


def test_hardware_without_serials_is_refused(spark, scratch):
    base = store(spark, f"{scratch}/in", drop=["serialNumber"])
    for make in (reports.full_report, reports.onboarding_report, reports.bridged_report):
        with pytest.raises(ValueError, match="serialNumber"):
            make(spark, base)
    for run in (exports.run_full_report, exports.run_bridged_report):
        with pytest.raises(ValueError, match="serialNumber"):
            run(spark, base, f"{scratch}/out", WHEN)
    assert not os.path.exists(f"{scratch}/out")


def test_product_falls_back_to_the_other_column_only_if_it_was_never_stored(spark, scratch):
    whole = Feeds(spark, data_dir("sf0.001")).hardware
    base = store(spark, f"{scratch}/in", drop=["productId"])
    got = reports.full_report(spark, base).select("customerId", "seq", "Product_ID")
    assert rows_of(got) == rows_of(whole.selectExpr("customerId", "seq", "basePid AS Product_ID"))
    base = store(spark, f"{scratch}/other", drop=["basePid"])
    got = reports.bridged_report(spark, base).select("customerId", "seq", "Product_ID").distinct()
    assert rows_of(got) == rows_of(whole.selectExpr("customerId", "seq", "productId AS Product_ID").distinct())


@pytest.mark.parametrize("missing", [["advisories"], ["eol_notices"], ["coverage", "eol_bulletins"],
                                     [f for f in FEEDS if f != "hardware"]])
def test_report_files_come_out_without_other_feeds(spark, scratch, missing):
    base = store(spark, f"{scratch}/in", leave_out=missing)
    rows = Feeds(spark, base).hardware.count()
    assert exports.run_full_report(spark, base, f"{scratch}/out", WHEN).rows == rows
    assert exports.run_bridged_report(spark, base, f"{scratch}/out", WHEN).rows >= rows


def test_many_customer_folders_are_listed_by_few_tasks(spark, scratch):
    base, tasks, key = f"{scratch}/in", int(spark.conf.get("spark.sql.shuffle.partitions")), "test-listing"
    customers = 3 * tasks + 40  # more than Spark lists without tasks
    rows = spark.range(customers).selectExpr("id AS customerId", "id AS seq", "id AS hwInstanceId", "'s' AS serialNumber")
    rows.coalesce(1).write.partitionBy("customerId").parquet(table_path(base, "hardware"))
    spark.sparkContext.setJobGroup(key, "")
    try:
        report = reports.mixed_columns_report(spark, base)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    known = spark.sparkContext.statusTracker()
    stages = [known.getStageInfo(s) for job in known.getJobIdsForGroup(key) for s in known.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= tasks
    assert report.count() == customers
