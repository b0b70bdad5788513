"""First-arrival lookups and the per-item joins the reports are made of.

Each lookup keeps, per key and tenant, the row with the lowest ``seq``;
a null key is one group, and in the item joins a null key matches the
lookup's null-key row.  Each item join returns one row per hardware row
(copies included), so the joins compose into the full report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.operators.dedupe import keep_first
from fleetrecon.operators.joins import catalog_join, lookup_join
from fleetrecon.sources.tables import Feeds

# Catalogs are shared by all tenants and stay small; broadcast them only
# while the counted rows stay under this bound.
CATALOG_BROADCAST_ROWS = 2_000_000

ELEMENT_COLUMNS = ["ipAddress", "hostname", "sysName", "swType", "swVersion",
                   "collectorId", "sysLocation"]
CONTRACT_COLUMNS = ["contractNumber", "coverageEndDate", "coverageStatus", "serviceLevel",
                    "serviceProgram"]


# --- lookups -----------------------------------------------------------------

def first_elements(network_elements: DataFrame) -> DataFrame:
    """The first listing of each device per tenant (null id one group)."""
    return keep_first(network_elements, ["customerId", "neInstanceId"])


def first_contracts(coverage: DataFrame) -> DataFrame:
    """The first contract line of each serial per tenant (exact text; null one group)."""
    return keep_first(coverage, ["customerId", "serialNumber"])


def first_bulletins(advisory_bulletins: DataFrame) -> DataFrame:
    """The first catalog row of each advisory id."""
    return keep_first(advisory_bulletins, ["securityAdvisoryInstanceId"])


def first_eol_bulletins(eol_bulletins: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The first catalog row of each end-of-life bulletin id (per tenant if keyed so)."""
    return keep_first(eol_bulletins, keys or ["hwEolInstanceId"])


def eol_dates_of(eol_notices: DataFrame, eol_bulletins: DataFrame,
                 tenant_catalog: bool = False) -> DataFrame:
    """Per tenant and item id, the dates of its first notice's first bulletin.

    A first notice without a bulletin gives null dates even when a later
    notice has one; the notice is chosen before the bulletin is looked up.
    ``tenant_catalog`` looks bulletins up in the notice's own tenant catalog.
    """
    notice = keep_first(eol_notices.select("customerId", "seq", "hwInstanceId", "hwEolInstanceId"),
                        ["customerId", "hwInstanceId"])
    keys = ["customerId", "hwEolInstanceId"] if tenant_catalog else ["hwEolInstanceId"]
    bulletin = first_eol_bulletins(eol_bulletins, keys).select(
        *keys, "lastDateOfSupport", "eoSwMaintenanceReleasesDate")
    if tenant_catalog:
        dated = lookup_join(notice, bulletin, keys, null_safe=False)
    else:
        dated = catalog_join(notice, bulletin, keys, CATALOG_BROADCAST_ROWS)
    return dated.select("customerId", "hwInstanceId", "lastDateOfSupport",
                        "eoSwMaintenanceReleasesDate")


# --- registered queries ----------------------------------------------------

def first_network_element(spark: SparkSession, base: str) -> DataFrame:
    """One listing per device: the first to arrive, whole."""
    ne = Feeds(spark, base).network_elements
    return first_elements(ne).select("customerId", "neInstanceId", "seq", "fetchedAt",
                                     *ELEMENT_COLUMNS)


def first_contract(spark: SparkSession, base: str) -> DataFrame:
    """One contract line per serial number: the first to arrive, not the newest."""
    co = Feeds(spark, base).coverage
    return first_contracts(co).select("customerId", "serialNumber", "seq", "neInstanceId",
                                      *CONTRACT_COLUMNS)


def first_advisory_bulletin(spark: SparkSession, base: str) -> DataFrame:
    """One bulletin row per advisory id, the first to arrive."""
    sab = Feeds(spark, base).advisory_bulletins
    return first_bulletins(sab).select("securityAdvisoryInstanceId", "seq", "advisoryId",
                                       "headline", "securityImpactRating", "cvssBaseScore",
                                       "publishedDate")


def hardware_network(spark: SparkSession, base: str) -> DataFrame:
    """Each hardware item with the attributes of its device's first listing."""
    feeds = Feeds(spark, base)
    hw = feeds.hardware.select("customerId", "seq", "hwInstanceId", "neInstanceId")
    dev = first_elements(feeds.network_elements).select("customerId", "neInstanceId",
                                                        *ELEMENT_COLUMNS)
    return lookup_join(hw, dev, ["customerId", "neInstanceId"])


def hardware_contract(spark: SparkSession, base: str) -> DataFrame:
    """Each hardware item with the first contract line of its serial."""
    feeds = Feeds(spark, base)
    hw = feeds.hardware.select("customerId", "seq", "serialNumber")
    con = first_contracts(feeds.coverage).select("customerId", "serialNumber", *CONTRACT_COLUMNS)
    return lookup_join(hw, con, ["customerId", "serialNumber"])


def eol_dates(spark: SparkSession, base: str) -> DataFrame:
    """Per item id, the support dates from its first end-of-life notice."""
    feeds = Feeds(spark, base)
    return eol_dates_of(feeds.eol_notices, feeds.eol_bulletins)


def eol_notice_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each notice with every bulletin row of its bulletin id (fan-out kept)."""
    feeds = Feeds(spark, base)
    notices = feeds.eol_notices.select("customerId", "seq", "hwInstanceId", "hwEolInstanceId")
    bulletins = feeds.eol_bulletins.select("hwEolInstanceId", F.col("seq").alias("bulletinSeq"),
                                           "lastDateOfSupport", "eoSwMaintenanceReleasesDate")
    return catalog_join(notices, bulletins, ["hwEolInstanceId"], CATALOG_BROADCAST_ROWS).select(
        "customerId", "seq", "hwInstanceId", "hwEolInstanceId", "bulletinSeq",
        "lastDateOfSupport", "eoSwMaintenanceReleasesDate")


def hardware_eol(spark: SparkSession, base: str) -> DataFrame:
    """Each hardware item with the dates of its first end-of-life notice."""
    feeds = Feeds(spark, base)
    hw = feeds.hardware.select("customerId", "seq", "hwInstanceId")
    dates = eol_dates_of(feeds.eol_notices, feeds.eol_bulletins)
    return lookup_join(hw, dates, ["customerId", "hwInstanceId"])


# --- reference SQL (DuckDB), over the tables registered under their names ---

FIRST_NETWORK_ELEMENT_SQL = """
SELECT customerId, neInstanceId, seq, fetchedAt, ipAddress, hostname, sysName, swType,
       swVersion, collectorId, sysLocation
FROM network_elements
QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1
"""

FIRST_CONTRACT_SQL = """
SELECT customerId, serialNumber, seq, neInstanceId, contractNumber, coverageEndDate,
       coverageStatus, serviceLevel, serviceProgram
FROM coverage
QUALIFY row_number() OVER (PARTITION BY customerId, serialNumber ORDER BY seq) = 1
"""

FIRST_ADVISORY_BULLETIN_SQL = """
SELECT securityAdvisoryInstanceId, seq, advisoryId, headline, securityImpactRating,
       cvssBaseScore, publishedDate
FROM advisory_bulletins
QUALIFY row_number() OVER (PARTITION BY securityAdvisoryInstanceId ORDER BY seq) = 1
"""

HARDWARE_NETWORK_SQL = """
WITH dev AS (
  SELECT * FROM network_elements
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1)
SELECT h.customerId, h.seq, h.hwInstanceId, h.neInstanceId, d.ipAddress, d.hostname,
       d.sysName, d.swType, d.swVersion, d.collectorId, d.sysLocation
FROM hardware h LEFT JOIN dev d
  ON h.customerId = d.customerId AND h.neInstanceId IS NOT DISTINCT FROM d.neInstanceId
"""

HARDWARE_CONTRACT_SQL = """
WITH con AS (
  SELECT * FROM coverage
  QUALIFY row_number() OVER (PARTITION BY customerId, serialNumber ORDER BY seq) = 1)
SELECT h.customerId, h.seq, h.serialNumber, c.contractNumber, c.coverageEndDate,
       c.coverageStatus, c.serviceLevel, c.serviceProgram
FROM hardware h LEFT JOIN con c
  ON h.customerId = c.customerId AND h.serialNumber IS NOT DISTINCT FROM c.serialNumber
"""

EOL_DATES_SQL = """
WITH n AS (
  SELECT * FROM eol_notices
  QUALIFY row_number() OVER (PARTITION BY customerId, hwInstanceId ORDER BY seq) = 1),
b AS (
  SELECT * FROM eol_bulletins
  QUALIFY row_number() OVER (PARTITION BY hwEolInstanceId ORDER BY seq) = 1)
SELECT n.customerId, n.hwInstanceId, b.lastDateOfSupport, b.eoSwMaintenanceReleasesDate
FROM n LEFT JOIN b ON n.hwEolInstanceId = b.hwEolInstanceId
"""

EOL_NOTICE_DATES_SQL = """
SELECT n.customerId, n.seq, n.hwInstanceId, n.hwEolInstanceId, b.seq AS bulletinSeq,
       b.lastDateOfSupport, b.eoSwMaintenanceReleasesDate
FROM eol_notices n LEFT JOIN eol_bulletins b ON n.hwEolInstanceId = b.hwEolInstanceId
"""

HARDWARE_EOL_SQL = """
WITH n AS (
  SELECT * FROM eol_notices
  QUALIFY row_number() OVER (PARTITION BY customerId, hwInstanceId ORDER BY seq) = 1),
b AS (
  SELECT * FROM eol_bulletins
  QUALIFY row_number() OVER (PARTITION BY hwEolInstanceId ORDER BY seq) = 1),
d AS (
  SELECT n.customerId, n.hwInstanceId, b.lastDateOfSupport, b.eoSwMaintenanceReleasesDate
  FROM n LEFT JOIN b ON n.hwEolInstanceId = b.hwEolInstanceId)
SELECT h.customerId, h.seq, h.hwInstanceId, d.lastDateOfSupport, d.eoSwMaintenanceReleasesDate
FROM hardware h LEFT JOIN d
  ON h.customerId = d.customerId AND h.hwInstanceId IS NOT DISTINCT FROM d.hwInstanceId
"""
