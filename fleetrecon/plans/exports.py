"""CSV exports: device rows in the report dialect, and the two report jobs.

The report jobs build the report, refuse customers whose hardware feed
cannot produce one, and write one CSV per customer under a folder stamped
with the run time; a rerun with the same run time replaces its files.
The refused customers (and, from pages, the feeds cut short by a missing or
unparsable page) are listed in ``_refused`` and ``_truncated`` inside it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.functions.csv import csv_line
from fleetrecon.operators.columns import require_feed
from fleetrecon.plans import page_reports, reports
from fleetrecon.plans.report import REPORT_COLUMNS, header_label
from fleetrecon.session import work_path
from fleetrecon.sinks.csv import stamped_path, write_customer_csv
from fleetrecon.sources.csv_records import read_csv_records
from fleetrecon.sources.tables import ELEMENT_FIELDS, TENANT_FEEDS, Feeds, read_table

FULL_REPORT_SUFFIX = "asset_report"
BRIDGED_REPORT_SUFFIX = "asset_report_bridged"
DEVICE_EXPORT_SUFFIX = "devices"


@dataclass
class ReportRun:
    """What a report run wrote and whom it refused."""
    path: str
    rows: int
    refused: DataFrame
    truncated: DataFrame | None = None


def device_lines(network_elements: DataFrame) -> DataFrame:
    """Each device row as its CSV line (the eight element fields, id as digits)."""
    return network_elements.select(
        "customerId", "seq", csv_line([F.col(c) for c in ELEMENT_FIELDS]).alias("line"))


def tenants_without_hardware(spark: SparkSession, base: str) -> DataFrame:
    """Tenants present in some feed whose hardware feed has no rows."""
    f = Feeds(spark, base)
    tenants = None
    for name in TENANT_FEEDS:
        ids = getattr(f, name).select("customerId").distinct()
        tenants = ids if tenants is None else tenants.union(ids)
    tenants = tenants.distinct()
    with_hw = f.hardware.select("customerId").distinct()
    return (tenants.join(with_hw, "customerId", "left_anti")
            .select("customerId", F.lit("no_hardware_records").alias("reason")))


def _write_list(df: DataFrame, path: str) -> None:
    """A small run list (refused customers, cut-short feeds) as one CSV with a header."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def _write_report(df: DataFrame, out: str, customers: DataFrame | None = None,
                  order_by: tuple[str, ...] = ("seq",)) -> int:
    """Write report rows and return their number, counted while writing."""
    return write_customer_csv(df, out, REPORT_COLUMNS, [header_label(c) for c in REPORT_COLUMNS],
                              order_by=order_by, customers=customers)


def with_device_order(rows: DataFrame, network_elements: DataFrame) -> DataFrame:
    """Bridged report rows with ``device_seq``, the first arrival of their device, to order repeated items."""
    first = network_elements.groupBy("customerId", F.col("neInstanceId").alias("bridgedElementId")).agg(
        F.min("seq").alias("device_seq"))
    return rows.join(first, ["customerId", "bridgedElementId"], "left")


def run_full_report(spark: SparkSession, base: str, out_base: str,
                    run_time: dt.datetime | None = None) -> ReportRun:
    """Write the full report of every tenant as CSV, one folder per tenant."""
    run_time = run_time or dt.datetime.now()
    out = stamped_path(out_base, run_time, FULL_REPORT_SUFFIX)
    require_feed(reports.report_hardware_of(spark, base), ["customerId", "seq", "serialNumber"], "hardware")
    rows = reports.full_report(spark, base)
    n = _write_report(rows, out, Feeds(spark, base).hardware.select("customerId"))
    refused = tenants_without_hardware(spark, base)
    _write_list(refused, f"{out}/_refused")
    return ReportRun(out, n, refused)


def run_bridged_report(spark: SparkSession, base: str, out_base: str,
                       run_time: dt.datetime | None = None) -> ReportRun:
    """Write the bridged report of every tenant as CSV, one folder per tenant."""
    run_time = run_time or dt.datetime.now()
    out = stamped_path(out_base, run_time, BRIDGED_REPORT_SUFFIX)
    require_feed(reports.report_hardware_of(spark, base), ["customerId", "seq", "serialNumber"], "hardware")
    f = Feeds(spark, base)
    rows = with_device_order(reports.bridged_report(spark, base), f.network_elements)
    n = _write_report(rows, out, f.hardware.select("customerId"), ("seq", "device_seq"))
    refused = tenants_without_hardware(spark, base)
    _write_list(refused, f"{out}/_refused")
    return ReportRun(out, n, refused)


def run_mixed_report(spark: SparkSession, base: str, out_base: str,
                     run_time: dt.datetime | None = None) -> ReportRun:
    """Write the full report of tenants whose stored tables lack different columns.

    Tenants whose hardware has no serialNumber column are listed as refused, with that column.
    """
    out = stamped_path(out_base, run_time or dt.datetime.now(), FULL_REPORT_SUFFIX)
    n = _write_report(reports.mixed_columns_report(spark, base), out)
    refused = reports.refused_for_columns(reports.hardware_columns(spark, base))
    _write_list(refused, f"{out}/_refused")
    return ReportRun(out, n, refused)


def run_report_from_pages(spark: SparkSession, base: str, out_base: str, bridged: bool = False,
                          run_time: dt.datetime | None = None) -> ReportRun:
    """Landed pages to report CSVs, listing cut-short feeds and refused tenants."""
    run_time = run_time or dt.datetime.now()
    suffix = BRIDGED_REPORT_SUFFIX if bridged else FULL_REPORT_SUFFIX
    out = stamped_path(out_base, run_time, suffix)
    feeds = page_reports.BRIDGED_FEEDS if bridged else page_reports.REPORT_FEEDS
    reading = page_reports.read_pages(read_table(spark, base, "feed_pages"), feeds)
    rows = (page_reports.bridged_report_of_records if bridged
            else page_reports.full_report_of_records)(reading.records)
    n = _write_report(rows, out)
    refused = page_reports.refused_customers(reading)
    truncated = page_reports.truncated_feeds(reading)
    _write_list(refused, f"{out}/_refused")
    _write_list(truncated, f"{out}/_truncated")
    return ReportRun(out, n, refused, truncated)


def export_devices(spark: SparkSession, base: str, out_base: str,
                   run_time: dt.datetime | None = None) -> str:
    """Write every device row as CSV, one folder per tenant, rows in arrival order."""
    run_time = run_time or dt.datetime.now()
    out = stamped_path(out_base, run_time, DEVICE_EXPORT_SUFFIX)
    ne = Feeds(spark, base).network_elements
    write_customer_csv(ne, out, ELEMENT_FIELDS, customers=ne.select("customerId"))
    return out


# --- registered queries ----------------------------------------------------

def csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Each device row's exact CSV line in the report dialect."""
    return device_lines(Feeds(spark, base).network_elements)


def report_files(spark: SparkSession, base: str) -> DataFrame:
    """Both reports written as one CSV per customer in the shared working folder, and read back by record.

    record 0 is the header; the others follow the report's order.
    """
    run_time, parts = dt.datetime.now(), []
    folder = work_path(spark, "reports", uuid.uuid4().hex)
    for name, run in (("full", run_full_report), ("bridged", run_bridged_report)):
        written = run(spark, base, folder, run_time)
        parts.append(read_csv_records(spark, f"{written.path}/customerId=*").select(
            F.lit(name).alias("report"), F.regexp_extract("path", r"/customerId=(\d+)/", 1).cast("bigint").alias("customerId"),
            "record_number", "record"))
    return parts[0].unionByName(parts[1])


# --- reference SQL (DuckDB) ------------------------------------------------

CSV_EXPORT_SQL = r"""
SELECT customerId, seq,
       array_to_string(list_transform(
         [CAST(neInstanceId AS VARCHAR), ipAddress, hostname, sysName, swType, swVersion,
          collectorId, sysLocation],
         lambda v: CASE WHEN v IS NULL THEN ''
                   WHEN regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                   ELSE v END), ',') AS line
FROM network_elements
"""
