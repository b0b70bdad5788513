"""The two reports straight from landed page envelopes.

Per tenant and feed the sequential reader's accepted records become text
tables (absent fields are null), then the report rules apply with three
differences: ids are text (``123`` and ``"123"`` are equal), the bulletin
catalogs are each tenant's own feeds, and a product id column falls back
by *field presence* per tenant - the preferred field is used when any of
the tenant's hardware records carries its key, else the other field.
Tenants whose hardware has no records, or no ``serialNumber`` field, are
refused and get no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.session import materialize
from fleetrecon.plans.reports import bridged_report_rows, full_report_rows, ready_hardware
from fleetrecon.sources import pages as P
from fleetrecon.sources.tables import FEED_FIELDS, read_table

REPORT_FEEDS = ("hardware", "network_elements", "coverage", "advisories", "advisory_bulletins",
                "eol_notices", "eol_bulletins")
BRIDGED_FEEDS = ("hardware", "network_elements", "coverage")


def feed_tables(records: DataFrame, feeds) -> dict[str, DataFrame]:
    """One text table per feed: customerId, seq and every field of the feed."""
    return {f: P.records_to_table(records.where(F.col("feed") == f), FEED_FIELDS[f],
                                  keep_absent=True)
            for f in feeds}


def hardware_flags(records: DataFrame, prefer: str) -> DataFrame:
    """Per tenant, whether any hardware record carries serialNumber and the preferred product field."""
    return P.customer_field_flags(records.where(F.col("feed") == "hardware"), ["serialNumber", prefer])


@dataclass
class PageReading:
    """Landed pages as a sequential reader takes them.

    records: the records of the accepted pages.  cutoff: where the reading of each feed stopped.
    """
    customers: DataFrame
    records: DataFrame
    cutoff: DataFrame


def read_pages(feed_pages: DataFrame, feeds) -> PageReading:
    """Read ``feeds`` and write what was read to the shared folder.

    Every feed table, the field flags, the report joins and the lists of
    refused customers and cut-short feeds read these copies, so bodies are
    parsed and the cut-off decided once per run.
    """
    pages = feed_pages.where(F.col("feed").isin(list(feeds)))
    cutoff = materialize(P.feed_cutoff(P.parse_pages(pages, payload=False)), "page-cutoff")
    return PageReading(feed_pages.select("customerId").distinct(),
                       materialize(P.feed_records(pages, cutoff=cutoff), "page-records"), cutoff)


def refused_customers(reading: PageReading) -> DataFrame:
    """Tenants whose hardware feed cannot produce a report, with the reason."""
    flags = P.customer_field_flags(reading.records.where(F.col("feed") == "hardware"), ["serialNumber"])
    joined = reading.customers.join(flags, "customerId", "left")
    reason = (F.when(F.coalesce("records", F.lit(0)) == 0, F.lit("no_hardware_records"))
               .when(~F.col("has_serialNumber"), F.lit("no_serialNumber_field")))
    return joined.select("customerId", reason.alias("reason")).where(F.col("reason").isNotNull())


def truncated_feeds(reading: PageReading) -> DataFrame:
    """Feeds whose reading stopped at a missing or unparsable page."""
    return reading.cutoff.where(F.col("truncated")).select("customerId", "feed", "last_page", "stop_status")


def full_report_of_records(records: DataFrame, keys: tuple[str, ...] = ("customerId", "seq")) -> DataFrame:
    """The full report from the records of the seven feeds."""
    t = feed_tables(records, REPORT_FEEDS)
    hw = ready_hardware(t["hardware"], hardware_flags(records, "productId"), "productId", "basePid")
    return full_report_rows(hw, t["network_elements"], t["coverage"], t["advisories"],
                            t["advisory_bulletins"], t["eol_notices"], t["eol_bulletins"],
                            tenant_catalogs=True, keys=keys)


def bridged_report_of_records(records: DataFrame) -> DataFrame:
    """The bridged report from the records of its three feeds."""
    t = feed_tables(records, BRIDGED_FEEDS)
    hw = ready_hardware(t["hardware"], hardware_flags(records, "basePid"), "basePid", "productId")
    return bridged_report_rows(hw, t["network_elements"], t["coverage"])


# --- registered queries ----------------------------------------------------

def full_report_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """Landed pages of the seven feeds to the full report, per tenant."""
    return full_report_of_records(read_pages(read_table(spark, base, "feed_pages"), REPORT_FEEDS).records)


def bridged_report_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """Landed hardware, device and contract pages to the bridged report, per tenant."""
    return bridged_report_of_records(read_pages(read_table(spark, base, "feed_pages"), BRIDGED_FEEDS).records)
