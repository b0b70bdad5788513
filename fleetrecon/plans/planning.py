"""Lists to plan with: hardware to replace, releases to upgrade, contracts to cancel, and device documents.

Dates in the feeds are text.  A text counts as a date when its first ten
characters are a valid day written ``YYYY-MM-DD``; what follows them, such as
a time of day, is ignored, and any other text is no date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.operators.joins import catalog_join, customer_join, lookup_join
from fleetrecon.plans.advisories import ADVISORY_ID, device_advisory_counts
from fleetrecon.plans.lookups import (CATALOG_BROADCAST_ROWS, eol_dates_of, first_bulletins, first_contracts,
                                      first_elements)
from fleetrecon.plans.report import device_name
from fleetrecon.plans.reports import FULL_REPORT_SQL, full_report
from fleetrecon.sources.tables import Feeds

#: Day that support and contract dates are compared with unless the caller names another.
REFERENCE_DAY = "2027-01-01"
ELEMENT = ["customerId", "neInstanceId"]


def leading_day(text: Column) -> Column:
    """The day that a text starts with, else null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), head.try_cast("date"))


def replacement_candidates(spark: SparkSession, base: str, day: str = REFERENCE_DAY) -> DataFrame:
    """Report rows past their last date of support before ``day`` on devices with critical advisories.

    These are the items to replace first; items without a contract stay.
    Both conditions drop unmatched rows, so the report's joins with the
    advisory counts and the support dates become inner joins.
    """
    past = F.date_diff(F.to_date(F.lit(day)), leading_day(F.col("Last_Date_of_Support")))
    return (full_report(spark, base).where(F.col("Critical_Security_Advisories") >= 1)
            .withColumn("days_past", past).where("days_past >= 1")
            .select("customerId", "seq", "Name", "Location", "Product_ID", "Serial_Number",
                    "Critical_Security_Advisories", "Last_Date_of_Support", "days_past", "Contract_Number",
                    "Coverage_Status"))


def release_upgrade_targets(spark: SparkSession, base: str) -> DataFrame:
    """Software releases with devices that have critical findings, over all customers.

    A device runs the release of its first listing.  Devices are counted per
    customer first, so that a common release is no hot group.
    """
    f = Feeds(spark, base)
    devices = first_elements(f.network_elements.where("neInstanceId IS NOT NULL").select(
        *ELEMENT, "seq", "swType", "swVersion"))
    critical = device_advisory_counts(f.advisories, f.advisory_bulletins).where("critical > 0").select(*ELEMENT, "critical")
    by_customer = devices.join(critical, ELEMENT, "left").groupBy("swType", "swVersion", "customerId").agg(
        F.count(F.lit(1)).alias("devices"), F.count("critical").alias("exposed"), F.sum("critical").alias("findings"))
    return (by_customer.groupBy("swType", "swVersion")
            .agg(F.sum("devices").alias("devices"), F.sum("exposed").alias("exposed_devices"),
                 F.count_if(F.col("exposed") > 0).alias("exposed_customers"),
                 F.sum("findings").alias("critical_findings"))
            .where("exposed_devices > 0"))


def idle_coverage(spark: SparkSession, base: str, day: str = REFERENCE_DAY) -> DataFrame:
    """Contract lines that still run on ``day`` for serials missing from the customer's hardware.

    ``other_customers`` counts the customers whose hardware does list the
    serial, for contracts that should move.  Customers without any hardware
    are left out, as nothing is known of what they run.
    """
    f = Feeds(spark, base)
    left = F.date_diff(leading_day(F.col("coverageEndDate")), F.to_date(F.lit(day)))
    running = (f.coverage.where("serialNumber <> ''").withColumn("days_left", left).where("days_left >= 0")
               .select("customerId", "seq", "serialNumber", "contractNumber", "coverageStatus", "serviceLevel",
                       "coverageEndDate", "days_left").dropDuplicates(["customerId", "seq"]))
    owned = f.hardware.where("serialNumber <> ''").select("customerId", "serialNumber").distinct()
    owners = owned.groupBy("serialNumber").agg(F.count(F.lit(1)).alias("other_customers"))
    known = customer_join(running, f.hardware.select("customerId").distinct(), how="inner")
    return (known.join(owned, ["customerId", "serialNumber"], "left_anti").join(owners, "serialNumber", "left")
            .select("customerId", "seq", "serialNumber", "contractNumber", "coverageStatus", "serviceLevel",
                    "coverageEndDate", "days_left", F.coalesce("other_customers", F.lit(0)).alias("other_customers")))


def _gather(rows: DataFrame, order: str, fields: list[str], name: str) -> DataFrame:
    """Per device, the rows as an array of ``fields``, ascending by ``order``, which no two rows of it share."""
    listed = F.sort_array(F.collect_list(F.struct(F.col(order).alias("__order"), F.struct(*fields).alias("__row"))))
    return rows.groupBy(*ELEMENT).agg(F.transform(listed, lambda x: x["__row"]).alias(name))


def device_dossier(spark: SparkSession, base: str) -> DataFrame:
    """One document per listed device: its first listing, its hardware items and its advisories.

    Items carry the contract and support date that the full report shows for
    them.  Lists are empty, never null.  Listings, items and advisories are
    grouped by device, so that joining them moves no row again.
    """
    f = Feeds(spark, base)
    listed = F.col("neInstanceId").isNotNull()
    devices = first_elements(f.network_elements.where(listed)).select(
        *ELEMENT, device_name(F.col("hostname"), F.col("sysName")).alias("Name"), "ipAddress", "swType", "swVersion",
        "sysLocation")

    items = f.hardware.where(listed).select("customerId", "seq", "neInstanceId", "hwInstanceId", "productId", "serialNumber")
    items = lookup_join(items.dropDuplicates(["customerId", "seq"]),
                        first_contracts(f.coverage).select("customerId", "serialNumber", "contractNumber"),
                        ["customerId", "serialNumber"])
    items = lookup_join(items, eol_dates_of(f.eol_notices, f.eol_bulletins).select(
        "customerId", "hwInstanceId", "lastDateOfSupport"), ["customerId", "hwInstanceId"])
    items = _gather(items, "seq", ["hwInstanceId", "productId", "serialNumber", "contractNumber", "lastDateOfSupport"], "items")

    findings = f.advisories.where(listed & F.col(ADVISORY_ID).isNotNull()).select(*ELEMENT, ADVISORY_ID).distinct()
    bulletins = first_bulletins(f.advisory_bulletins).select(ADVISORY_ID, "advisoryId", "securityImpactRating")
    findings = _gather(catalog_join(findings, bulletins, [ADVISORY_ID], CATALOG_BROADCAST_ROWS), ADVISORY_ID,
                       [ADVISORY_ID, "advisoryId", "securityImpactRating"], "advisories")
    return devices.join(items, ELEMENT, "left").join(findings, ELEMENT, "left").select(
        *devices.columns, *[F.coalesce(c, F.array()).alias(c) for c in ("items", "advisories")])


# --- reference SQL (DuckDB) ------------------------------------------------

_DAY = "CASE WHEN regexp_full_match({0}[:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({0}[:10] AS DATE) END"

REPLACEMENT_CANDIDATES_SQL = f"""
SELECT customerId, seq, Name, Location, Product_ID, Serial_Number, Critical_Security_Advisories, Last_Date_of_Support,
       date_diff('day', {_DAY.format("Last_Date_of_Support")}, DATE '{REFERENCE_DAY}') AS days_past,
       Contract_Number, Coverage_Status
FROM ({FULL_REPORT_SQL}) WHERE Critical_Security_Advisories >= 1 AND days_past >= 1
"""

RELEASE_UPGRADE_TARGETS_SQL = """
WITH dev AS (
  SELECT * FROM network_elements WHERE neInstanceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1),
hits AS (
  SELECT a.customerId, a.neInstanceId, count(*) AS n
  FROM advisories a JOIN advisory_bulletins b USING (securityAdvisoryInstanceId)
  WHERE b.securityImpactRating = 'Critical' GROUP BY ALL)
SELECT d.swType, d.swVersion, count(*) AS devices, count(h.n) AS exposed_devices,
       count(DISTINCT h.customerId) AS exposed_customers, CAST(sum(h.n) AS BIGINT) AS critical_findings
FROM dev d LEFT JOIN hits h ON d.customerId = h.customerId AND d.neInstanceId = h.neInstanceId
GROUP BY d.swType, d.swVersion HAVING count(h.n) > 0
"""

IDLE_COVERAGE_SQL = f"""
WITH lines AS (
  SELECT DISTINCT customerId, seq, serialNumber, contractNumber, coverageStatus, serviceLevel, coverageEndDate,
         date_diff('day', DATE '{REFERENCE_DAY}', {_DAY.format("coverageEndDate")}) AS days_left
  FROM coverage WHERE serialNumber IS NOT NULL AND serialNumber <> '')
SELECT c.*, (SELECT count(DISTINCT h.customerId) FROM hardware h WHERE h.serialNumber = c.serialNumber) AS other_customers
FROM lines c
WHERE days_left >= 0 AND customerId IN (SELECT customerId FROM hardware)
  AND NOT EXISTS (SELECT 1 FROM hardware h WHERE h.customerId = c.customerId AND h.serialNumber = c.serialNumber)
"""

DEVICE_DOSSIER_SQL = f"""
WITH dev AS (
  SELECT * FROM network_elements WHERE neInstanceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1),
shown AS (SELECT DISTINCT customerId, seq, Contract_Number, Last_Date_of_Support FROM ({FULL_REPORT_SQL})),
hw AS (SELECT DISTINCT customerId, seq, neInstanceId, hwInstanceId, productId, serialNumber FROM hardware),
items AS (
  SELECT customerId, neInstanceId, list(struct_pack(hwInstanceId, productId, serialNumber,
         contractNumber := Contract_Number, lastDateOfSupport := Last_Date_of_Support) ORDER BY seq) AS items
  FROM hw JOIN shown USING (customerId, seq) GROUP BY ALL),
cat AS (
  SELECT * FROM advisory_bulletins
  QUALIFY row_number() OVER (PARTITION BY securityAdvisoryInstanceId ORDER BY seq) = 1),
found AS (
  SELECT customerId, neInstanceId, list(struct_pack(securityAdvisoryInstanceId, advisoryId, securityImpactRating)
         ORDER BY securityAdvisoryInstanceId) AS advisories
  FROM (SELECT DISTINCT customerId, neInstanceId, securityAdvisoryInstanceId FROM advisories
        WHERE securityAdvisoryInstanceId IS NOT NULL) LEFT JOIN cat USING (securityAdvisoryInstanceId)
  GROUP BY ALL)
SELECT d.customerId, d.neInstanceId, CASE WHEN hostname <> '' THEN hostname ELSE sysName END AS Name, ipAddress, swType,
       swVersion, sysLocation, coalesce(items, []) AS items, coalesce(advisories, []) AS advisories
FROM dev d LEFT JOIN items i ON d.customerId = i.customerId AND d.neInstanceId = i.neInstanceId
LEFT JOIN found a ON d.customerId = a.customerId AND d.neInstanceId = a.neInstanceId
"""
