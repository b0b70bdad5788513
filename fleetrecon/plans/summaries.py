"""Per-tenant summaries over the report's matching rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.operators.joins import lookup_join
from fleetrecon.plans.lookups import eol_dates_of, first_contracts, first_elements
from fleetrecon.sources.tables import Feeds


def leading_year(date_text: Column) -> Column:
    """The first four characters as a year when they are four digits, else null."""
    head = F.substring(date_text, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def coverage_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Hardware rows per tenant by the status of their first contract line."""
    f = Feeds(spark, base)
    hw = f.hardware.select("customerId", "seq", "serialNumber")
    status = first_contracts(f.coverage).select("customerId", "serialNumber", "coverageStatus")
    return (lookup_join(hw, status, ["customerId", "serialNumber"])
            .groupBy("customerId", "coverageStatus").agg(F.count(F.lit(1)).alias("items")))


def software_release_summary(spark: SparkSession, base: str) -> DataFrame:
    """Devices per tenant by software type and release of their first listing."""
    ne = Feeds(spark, base).network_elements
    dev = first_elements(ne.where(F.col("neInstanceId").isNotNull()))
    return dev.groupBy("customerId", "swType", "swVersion").agg(F.count(F.lit(1)).alias("devices"))


def product_family_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant and product family: hardware rows and those whose serial has a contract line."""
    f = Feeds(spark, base)
    hw = f.hardware.select("customerId", "seq", "serialNumber", "productFamily")
    serials = (f.coverage.where(F.col("serialNumber").isNotNull())
               .select("customerId", "serialNumber").distinct()
               .withColumn("covered", F.lit(True)))
    return (lookup_join(hw, serials, ["customerId", "serialNumber"], null_safe=False)
            .groupBy("customerId", "productFamily")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if(F.coalesce("covered", F.lit(False))).alias("covered"))
            .withColumn("covered_share", F.col("covered") / F.col("items")))


def eol_year_summary(spark: SparkSession, base: str) -> DataFrame:
    """Hardware rows per tenant by the year of their last date of support."""
    f = Feeds(spark, base)
    hw = f.hardware.select("customerId", "seq", "hwInstanceId")
    dates = eol_dates_of(f.eol_notices, f.eol_bulletins).select(
        "customerId", "hwInstanceId", "lastDateOfSupport")
    return (lookup_join(hw, dates, ["customerId", "hwInstanceId"])
            .groupBy("customerId", leading_year(F.col("lastDateOfSupport")).alias("support_year"))
            .agg(F.count(F.lit(1)).alias("items")))


def coverage_end_year_summary(spark: SparkSession, base: str) -> DataFrame:
    """Hardware rows per tenant by the year their report contract ends, for renewal planning.

    Each hardware row takes the first contract line of its exact serial (a
    null serial matching a null serial), as the report does; the year is
    the first four characters of coverageEndDate when they are digits, and
    null for items without a contract or a readable date.
    """
    f = Feeds(spark, base)
    hw = f.hardware.select("customerId", "seq", "serialNumber")
    ends = first_contracts(f.coverage).select("customerId", "serialNumber", "coverageEndDate")
    return (lookup_join(hw, ends, ["customerId", "serialNumber"])
            .groupBy("customerId", leading_year(F.col("coverageEndDate")).alias("end_year"))
            .agg(F.count(F.lit(1)).alias("items")))


def eol_family_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant and product family: items, items with a last date of support, the earliest.

    Dates come from each item's first end-of-life notice, as in the report;
    the earliest is the smallest date text (dates are ``YYYY-MM-DD``).
    """
    f = Feeds(spark, base)
    hw = f.hardware.select("customerId", "seq", "hwInstanceId", "productFamily")
    dates = eol_dates_of(f.eol_notices, f.eol_bulletins).select(
        "customerId", "hwInstanceId", "lastDateOfSupport")
    return (lookup_join(hw, dates, ["customerId", "hwInstanceId"])
            .groupBy("customerId", "productFamily")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count("lastDateOfSupport").alias("with_support_date"),
                 F.min("lastDateOfSupport").alias("earliest_support_date")))


# --- reference SQL (DuckDB) ------------------------------------------------

COVERAGE_STATUS_SUMMARY_SQL = """
WITH con AS (
  SELECT * FROM coverage
  QUALIFY row_number() OVER (PARTITION BY customerId, serialNumber ORDER BY seq) = 1)
SELECT h.customerId, c.coverageStatus, count(*) AS items
FROM hardware h LEFT JOIN con c
  ON h.customerId = c.customerId AND h.serialNumber IS NOT DISTINCT FROM c.serialNumber
GROUP BY h.customerId, c.coverageStatus
"""

SOFTWARE_RELEASE_SUMMARY_SQL = """
WITH dev AS (
  SELECT * FROM network_elements WHERE neInstanceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1)
SELECT customerId, swType, swVersion, count(*) AS devices FROM dev
GROUP BY customerId, swType, swVersion
"""

PRODUCT_FAMILY_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT customerId, serialNumber FROM coverage WHERE serialNumber IS NOT NULL),
x AS (
  SELECT h.customerId, h.productFamily, s.serialNumber IS NOT NULL AS covered
  FROM hardware h LEFT JOIN s ON h.customerId = s.customerId AND h.serialNumber = s.serialNumber)
SELECT customerId, productFamily, count(*) AS items,
       count(CASE WHEN covered THEN 1 END) AS covered,
       count(CASE WHEN covered THEN 1 END) / count(*) AS covered_share
FROM x GROUP BY customerId, productFamily
"""

EOL_YEAR_SUMMARY_SQL = """
WITH n AS (
  SELECT * FROM eol_notices
  QUALIFY row_number() OVER (PARTITION BY customerId, hwInstanceId ORDER BY seq) = 1),
b AS (
  SELECT * FROM eol_bulletins
  QUALIFY row_number() OVER (PARTITION BY hwEolInstanceId ORDER BY seq) = 1),
d AS (
  SELECT n.customerId, n.hwInstanceId, b.lastDateOfSupport
  FROM n LEFT JOIN b ON n.hwEolInstanceId = b.hwEolInstanceId),
x AS (
  SELECT h.customerId,
         CASE WHEN regexp_full_match(substr(d.lastDateOfSupport, 1, 4), '[0-9]{4}')
              THEN CAST(substr(d.lastDateOfSupport, 1, 4) AS INTEGER) END AS support_year
  FROM hardware h LEFT JOIN d ON h.customerId = d.customerId AND h.hwInstanceId = d.hwInstanceId)
SELECT customerId, support_year, count(*) AS items FROM x GROUP BY customerId, support_year
"""

COVERAGE_END_YEAR_SUMMARY_SQL = """
WITH con AS (
  SELECT * FROM coverage
  QUALIFY row_number() OVER (PARTITION BY customerId, serialNumber ORDER BY seq) = 1),
x AS (
  SELECT h.customerId,
         CASE WHEN regexp_full_match(substr(c.coverageEndDate, 1, 4), '[0-9]{4}')
              THEN CAST(substr(c.coverageEndDate, 1, 4) AS INTEGER) END AS end_year
  FROM hardware h LEFT JOIN con c
    ON h.customerId = c.customerId AND h.serialNumber IS NOT DISTINCT FROM c.serialNumber)
SELECT customerId, end_year, count(*) AS items FROM x GROUP BY customerId, end_year
"""

EOL_FAMILY_EXPOSURE_SQL = """
WITH n AS (
  SELECT * FROM eol_notices
  QUALIFY row_number() OVER (PARTITION BY customerId, hwInstanceId ORDER BY seq) = 1),
b AS (
  SELECT * FROM eol_bulletins
  QUALIFY row_number() OVER (PARTITION BY hwEolInstanceId ORDER BY seq) = 1),
d AS (
  SELECT n.customerId, n.hwInstanceId, b.lastDateOfSupport
  FROM n LEFT JOIN b ON n.hwEolInstanceId = b.hwEolInstanceId)
SELECT h.customerId, h.productFamily, count(*) AS items,
       count(d.lastDateOfSupport) AS with_support_date,
       min(d.lastDateOfSupport) AS earliest_support_date
FROM hardware h LEFT JOIN d ON h.customerId = d.customerId AND h.hwInstanceId = d.hwInstanceId
GROUP BY h.customerId, h.productFamily
"""
