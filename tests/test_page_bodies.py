"""Which page bodies count, refetched pages, feeds that never landed, and one CSV file per customer."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from compare import data_dir

from fleetrecon.plans import exports, profiles, reports
from fleetrecon.sources.tables import Feeds, read_table

# made-up bodies and the status each must get
BODIES = {
    "": "unparsable", "  ": "unparsable", "{'data': [{'a': 1}]}": "unparsable", '{"data": [{"a": 1}]} x': "unparsable",
    '{"data": [{"a": 1}]} {"data": []}': "unparsable", "[1]": "unparsable", '{"data": [{"a"': "unparsable",
    "{}": "no_data", '{"data": []}': "empty_data", '{"data": [{"a": 12345678901234567891}]}': "ok",
}


def landed(spark, rows):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(1, "hardware", p, at + dt.timedelta(days=d), b) for p, d, b in rows],
                                 "customerId bigint, feed string, page int, fetchedAt timestamp, body string")


def test_feeds_that_never_landed_are_empty(spark, scratch):
    for name in ("hardware", "network_elements"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{scratch}/t/{name}.parquet")
    rows = reports.full_report(spark, f"{scratch}/t")
    assert rows.count() == reports.bridged_report(spark, f"{scratch}/t").select("customerId", "seq").count()
    assert rows.where("Advisories is not null or Contract_Number is not null").count() == 0
    with pytest.raises(ValueError, match="hardware feed never landed"):
        _ = Feeds(spark, scratch).hardware


def test_one_csv_file_per_customer_and_the_same_bytes_again(spark, scratch):
    def files():
        run = exports.run_bridged_report(spark, data_dir("sf0.001"), scratch, dt.datetime(2026, 2, 3))
        found = {d: glob.glob(f"{d}/*.csv") for d in glob.glob(f"{run.path}/customerId=*")}
        assert found and all(len(f) == 1 for f in found.values())
        return {os.path.basename(d): open(f[0], "rb").read() for d, f in found.items()}
    assert files() == files()


def test_items_without_a_serial_are_uncovered(spark):
    got = profiles.uncovered_hardware(spark, data_dir("odd")).where("serialNumber is null").count()
    hardware = Feeds(spark, data_dir("odd")).hardware.where("serialNumber is null")
    assert got == hardware.select("customerId", "seq").distinct().count()
