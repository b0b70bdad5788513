"""CSV dialect, per-customer files and the report writers."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os

from compare import data_dir, rows_of
from pyspark.sql import functions as F

from fleetrecon.functions.csv import csv_header, csv_line
from fleetrecon.plans import exports, reports
from fleetrecon.plans.report import REPORT_COLUMNS, header_label
from fleetrecon.sinks.csv import run_stamp, write_customer_csv
from fleetrecon.sources.csv_records import read_csv_records
from fleetrecon.sources.tables import ELEMENT_FIELDS


def _customer_files(path):
    """{customerId: text of its only file}, which has the name of the run's folder."""
    out = {}
    for folder in sorted(glob.glob(os.path.join(path, "customerId=*"))):
        assert os.listdir(folder) == [os.path.basename(path) + ".csv"]
        with open(os.path.join(folder, os.listdir(folder)[0]), encoding="utf-8", newline="") as file:
            out[int(folder.rsplit("=", 1)[1])] = file.read()
    return out


def test_dialect_of_odd_values(spark):
    values = ["", None, "a,b", 'say "hi"', " pad ", "x\ny", "a\rb", "é ñ", "plain"]
    df = spark.createDataFrame([tuple(values)], ",".join(f"c{i} string" for i in range(9)))
    line = df.select(csv_line([df[c] for c in df.columns]).alias("l")).first()["l"]
    assert line == ',,"a,b","say ""hi""", pad ,"x\ny","a\rb",é ñ,plain'


def test_header_labels():
    labels = [header_label(c) for c in REPORT_COLUMNS]
    assert labels[2] == "Product ID" and labels[-1] == "Sales Order Number"
    assert csv_header(["a", "b,c"]) == 'a,"b,c"'


def test_device_export_round_trip(spark, scratch):
    base = data_dir("odd")
    when = dt.datetime(2026, 3, 4, 5, 6, 7)
    out = exports.export_devices(spark, base, scratch, when)
    assert os.path.basename(out) == "20260304_050607_devices"
    lines = exports.csv_export(spark, base).collect()
    want = {}
    for r in sorted(lines, key=lambda r: (r["customerId"], r["seq"])):
        want.setdefault(r["customerId"], []).append(r["line"])
    files = _customer_files(out)
    assert set(files) == set(want)
    for cust, text in files.items():
        assert text == "\n".join([",".join(ELEMENT_FIELDS), *want[cust]]) + "\n"


def test_full_report_files(spark, scratch):
    base = data_dir("sf0.001")
    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    run = exports.run_full_report(spark, base, scratch, when)
    assert run.path.endswith(run_stamp(when) + "_asset_report")
    rows = reports.full_report(spark, base)
    assert run.rows == rows.count()
    files = _customer_files(run.path)
    per_customer = {r["customerId"]: r["count"] for r in rows.groupBy("customerId").count().collect()}
    assert set(files) == set(per_customer)
    header = ",".join(header_label(c) for c in REPORT_COLUMNS)
    for cust, text in files.items():
        assert text.startswith(header + "\n")
        assert text.count("\n") >= per_customer[cust] + 1
    # a rerun for the same run time replaces the files, never appends
    again = exports.run_full_report(spark, base, scratch, when)
    assert _customer_files(again.path) == files


def plain_records(text):
    """Records of a CSV text: line feeds outside quotes end them."""
    records, start, quoted = [], 0, False
    for i, c in enumerate(text):
        quoted ^= c == '"'
        if c == "\n" and not quoted:
            records.append(text[start:i])
            start = i + 1
    return records + ([text[start:]] if text[start:] else [])


def test_records_are_read_back_from_any_split(spark, scratch):
    """Made-up rows with line breaks and quotes, in files that are cut into small parts."""
    odd = ['a', 'x\ny', '"', '\n\n\n', 'say "hi"\n', '\r\n', '', 'é,\n"', 'z' * 90]
    rows = [(c, i, odd[(i * 7 + c) % 9], odd[i % 9]) for c in (1, 2) for i in range(400)] + [(3, 1, 'only', '')]
    df = spark.createDataFrame(rows, "customerId bigint, seq bigint, a string, b string").repartition(7)
    assert write_customer_csv(df, f"{scratch}/run", ["a", "b"]) == 801
    files = _customer_files(f"{scratch}/run")
    for size in ("300", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        got = read_csv_records(spark, f"{scratch}/run/customerId=*").collect()
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        for c, text in files.items():
            mine = sorted((r.record_number, r.record) for r in got if f"customerId={c}/" in r.path)
            assert mine == list(enumerate(plain_records(text)))
            assert list(csv.reader(io.StringIO(text, newline="")))[1:] == [[a, b] for k, _, a, b in rows if k == c]


def test_large_customer_is_written_in_parts(spark, scratch):
    df = spark.range(20_000).selectExpr("7L AS customerId", "id AS seq", "repeat('x', 50) AS a")
    write_customer_csv(df.repartition(4), f"{scratch}/run", ["seq", "a"], partitions=5)
    lines = _customer_files(f"{scratch}/run")[7].splitlines()
    assert lines == ["seq,a", *[f"{i},{'x' * 50}" for i in range(20_000)]]
    assert os.listdir(f"{scratch}/run") == ["customerId=7"]  # no parts are left


def test_report_files_hold_both_reports(spark):
    base = data_dir("odd")
    got = exports.report_files(spark, base)
    assert got.columns == ["report", "customerId", "record_number", "record"]
    counts = {r["report"]: r["count"] for r in got.where("record_number > 0").groupBy("report").count().collect()}
    assert counts == {"full": reports.full_report(spark, base).count(), "bridged": reports.bridged_report(spark, base).count()}
    line = csv_line([F.col(c) for c in REPORT_COLUMNS])
    want = reports.full_report(spark, base).select("customerId", line.alias("record"))
    assert rows_of(got.where("report = 'full' AND record_number > 0").select("customerId", "record")) == rows_of(want)


def test_report_from_pages_lists_refused_and_truncated(spark, scratch):
    run = exports.run_report_from_pages(spark, data_dir("sf0.001"), scratch,
                                        run_time=dt.datetime(2026, 2, 3, 4, 5, 6))
    refused = spark.read.option("header", True).csv(run.path + "/_refused")
    assert {r["reason"] for r in refused.collect()} <= {"no_hardware_records",
                                                        "no_serialNumber_field"}
    assert refused.count() == run.refused.count() > 0
    truncated = spark.read.option("header", True).csv(run.path + "/_truncated")
    assert truncated.count() == run.truncated.count()
    assert set(_customer_files(run.path)) == {
        r["customerId"] for r in spark.read.parquet(
            data_dir("sf0.001") + "/feed_pages.parquet").select("customerId").distinct()
        .collect()} - {int(r["customerId"]) for r in refused.collect()}
