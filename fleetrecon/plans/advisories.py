"""Security-advisory findings: severities, per-device counts and rankings.

A finding (advisories row) pairs with every catalog row of its advisory id,
so a bulletin listed twice counts the finding twice; a finding with a null
or unknown id forms one pair without a rating.  Only the exact rating
``'Critical'`` is critical.

The catalog is reduced to one row per id holding its row count and its
critical row count, so counting never multiplies finding rows: each finding
adds ``max(bulletins, 1)`` pairs and ``critical_bulletins`` critical pairs.
The reduced catalog is broadcast after a row count; beyond the bound the
findings are first pre-aggregated per (tenant, device, advisory) and then
shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrecon.operators.joins import catalog_join, lookup_join, within_rows
from fleetrecon.plans.lookups import CATALOG_BROADCAST_ROWS, first_bulletins
from fleetrecon.sources.tables import Feeds

CRITICAL = "Critical"  # the one rating value counted as critical, compared exactly
ADVISORY_ID = "securityAdvisoryInstanceId"


def is_critical(rating: Column) -> Column:
    """True only for the exact rating text; null is not critical."""
    return F.coalesce(rating == F.lit(CRITICAL), F.lit(False))


def bulletin_weights(advisory_bulletins: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per advisory id (and tenant, for tenant catalogs): rows and critical rows."""
    return (advisory_bulletins
            .groupBy(*(keys or [ADVISORY_ID]))
            .agg(F.count(F.lit(1)).alias("bulletins"),
                 F.count_if(is_critical(F.col("securityImpactRating"))).alias("critical_bulletins")))


def device_advisory_counts(advisories: DataFrame, advisory_bulletins: DataFrame,
                           tenant_catalog: bool = False) -> DataFrame:
    """Per tenant and non-null device: total and critical finding pairs.

    Devices without findings do not appear; a device with findings but no
    critical pair has ``critical`` 0.  ``tenant_catalog`` matches findings
    with the catalog rows of their own tenant (catalogs read per tenant).
    """
    keys = ["customerId", ADVISORY_ID] if tenant_catalog else [ADVISORY_ID]
    weights = bulletin_weights(advisory_bulletins, keys)
    findings = advisories.where(F.col("neInstanceId").isNotNull())
    # the raw catalog bounds the per-id weights; checking it avoids an aggregation job
    if not tenant_catalog and within_rows(advisory_bulletins, CATALOG_BROADCAST_ROWS):
        weighted = (findings.select("customerId", "neInstanceId", ADVISORY_ID)
                    .join(F.broadcast(weights), ADVISORY_ID, "left")
                    .select("customerId", "neInstanceId",
                            F.coalesce("bulletins", F.lit(1)).alias("pairs"),
                            F.coalesce("critical_bulletins", F.lit(0)).alias("critical_pairs")))
    else:
        pre = (findings.groupBy("customerId", "neInstanceId", ADVISORY_ID)
               .agg(F.count(F.lit(1)).alias("n")))
        weighted = (lookup_join(pre, weights, keys, null_safe=False,
                                salt_by=["customerId", "neInstanceId"])
                    .select("customerId", "neInstanceId",
                            (F.col("n") * F.coalesce("bulletins", F.lit(1))).alias("pairs"),
                            (F.col("n") * F.coalesce("critical_bulletins", F.lit(0)))
                            .alias("critical_pairs")))
    return (weighted.groupBy("customerId", "neInstanceId")
            .agg(F.sum("pairs").cast("bigint").alias("advisories"),
                 F.sum("critical_pairs").cast("bigint").alias("critical")))


def finding_bulletins(advisories: DataFrame, advisory_bulletins: DataFrame) -> DataFrame:
    """Each finding with every catalog row of its id (bulletinSeq, rating), or none."""
    cat = advisory_bulletins.select("securityAdvisoryInstanceId", F.col("seq").alias("bulletinSeq"),
                                    "securityImpactRating")
    return catalog_join(advisories, cat, ["securityAdvisoryInstanceId"], CATALOG_BROADCAST_ROWS)


# --- registered queries ----------------------------------------------------

def advisory_totals(spark: SparkSession, base: str) -> DataFrame:
    """Findings per device (copies counted) and distinct advisories among them."""
    sa = Feeds(spark, base).advisories
    return (sa.where(F.col("neInstanceId").isNotNull())
            .groupBy("customerId", "neInstanceId")
            .agg(F.count(F.lit(1)).alias("findings"),
                 F.countDistinct("securityAdvisoryInstanceId").alias("distinct_advisories")))


def advisory_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per device, total and critical advisory counts as the full report uses them."""
    feeds = Feeds(spark, base)
    return device_advisory_counts(feeds.advisories, feeds.advisory_bulletins)


def critical_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per device, critical finding pairs; devices without one are left out."""
    feeds = Feeds(spark, base)
    return (device_advisory_counts(feeds.advisories, feeds.advisory_bulletins)
            .where(F.col("critical") > 0)
            .select("customerId", "neInstanceId", "critical"))


def critical_advisories(spark: SparkSession, base: str) -> DataFrame:
    """Every (finding, catalog row) pair whose rating is exactly Critical."""
    feeds = Feeds(spark, base)
    crit = (feeds.advisory_bulletins.where(is_critical(F.col("securityImpactRating")))
            .select("securityAdvisoryInstanceId", F.col("seq").alias("bulletinSeq"),
                    "advisoryId", "cvssBaseScore"))
    sa = feeds.advisories.select("customerId", "seq", "neInstanceId", "securityAdvisoryInstanceId")
    return (catalog_join(sa, crit, ["securityAdvisoryInstanceId"], CATALOG_BROADCAST_ROWS, how="inner")
            .select("customerId", "seq", "bulletinSeq", "neInstanceId",
                    "securityAdvisoryInstanceId", "advisoryId", "cvssBaseScore"))


def advisory_severity(spark: SparkSession, base: str) -> DataFrame:
    """Each finding with the rating of every catalog row of its id."""
    feeds = Feeds(spark, base)
    sa = feeds.advisories.select("customerId", "seq", "neInstanceId", "securityAdvisoryInstanceId")
    return finding_bulletins(sa, feeds.advisory_bulletins).select(
        "customerId", "seq", "neInstanceId", "securityAdvisoryInstanceId", "bulletinSeq",
        "securityImpactRating")


def hardware_advisory_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each hardware item with its device's total and critical advisory counts."""
    feeds = Feeds(spark, base)
    hw = feeds.hardware.select("customerId", "seq", "neInstanceId")
    counts = device_advisory_counts(feeds.advisories, feeds.advisory_bulletins)
    return lookup_join(hw, counts, ["customerId", "neInstanceId"], null_safe=False)


def advisories_without_bulletin(spark: SparkSession, base: str) -> DataFrame:
    """Findings whose advisory id is null or missing from the catalog."""
    feeds = Feeds(spark, base)
    ids = feeds.advisory_bulletins.select("securityAdvisoryInstanceId").distinct()
    sa = feeds.advisories.select("customerId", "neInstanceId", "securityAdvisoryInstanceId")
    if within_rows(feeds.advisory_bulletins, CATALOG_BROADCAST_ROWS):
        orphans = sa.join(F.broadcast(ids), "securityAdvisoryInstanceId", "left_anti")
    else:
        orphans = sa.join(ids, "securityAdvisoryInstanceId", "left_anti")
    return (orphans.groupBy("customerId", "securityAdvisoryInstanceId")
            .agg(F.count(F.lit(1)).alias("findings"),
                 F.countDistinct("neInstanceId").alias("elements")))


def customer_advisory_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant: exposed devices, critical devices, finding pairs and exposed items."""
    feeds = Feeds(spark, base)
    per_device = device_advisory_counts(feeds.advisories, feeds.advisory_bulletins)
    critical_devices = per_device.where(F.col("critical") > 0).select(
        "customerId", "neInstanceId", F.lit(1).alias("is_critical_device"))
    exposed = (lookup_join(feeds.hardware.select("customerId", "seq", "neInstanceId"),
                           critical_devices, ["customerId", "neInstanceId"], how="inner",
                           null_safe=False)
               .groupBy("customerId").agg(F.count(F.lit(1)).alias("exposed_items")))
    per_customer = per_device.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(F.col("critical") > 0).alias("critical_elements"),
        F.sum("advisories").cast("bigint").alias("findings"),
        F.sum("critical").cast("bigint").alias("critical_findings"))
    # every tenant with findings gets a row, also when none of them names a device
    tenants = feeds.advisories.select("customerId").distinct()
    counts = ["elements", "critical_elements", "findings", "critical_findings", "exposed_items"]
    return (tenants.join(per_customer, "customerId", "left").join(exposed, "customerId", "left")
            .select("customerId",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def top_critical_elements(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Per tenant, the ``n`` devices with the most critical finding pairs."""
    feeds = Feeds(spark, base)
    per_device = device_advisory_counts(feeds.advisories, feeds.advisory_bulletins)
    w = Window.partitionBy("customerId").orderBy(
        F.col("critical").desc(), F.col("advisories").desc(), F.col("neInstanceId").asc())
    return (per_device.where(F.col("critical") > 0)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("customerId", F.col("rank").cast("int"), "neInstanceId", "critical",
                    "advisories"))


def top_advisories(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` advisories affecting the most devices across all tenants."""
    feeds = Feeds(spark, base)
    sa = feeds.advisories.where(F.col("securityAdvisoryInstanceId").isNotNull())
    per_device = (sa.where(F.col("neInstanceId").isNotNull())
                  .select("securityAdvisoryInstanceId", "customerId", "neInstanceId").distinct())
    devices = per_device.groupBy("securityAdvisoryInstanceId").agg(
        F.count(F.lit(1)).alias("devices"))
    customers = (sa.select("securityAdvisoryInstanceId", "customerId").distinct()
                 .groupBy("securityAdvisoryInstanceId").agg(F.count(F.lit(1)).alias("customers")))
    stats = customers.join(devices, "securityAdvisoryInstanceId", "left").select(
        "securityAdvisoryInstanceId", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"),
        "customers")
    # the global ranking needs one ordering; only the top n rows reach it
    top = stats.orderBy(F.col("devices").desc(), F.col("securityAdvisoryInstanceId").asc()).limit(n)
    w = Window.orderBy(F.col("devices").desc(), F.col("securityAdvisoryInstanceId").asc())
    first = first_bulletins(feeds.advisory_bulletins).select(
        "securityAdvisoryInstanceId", "advisoryId", "securityImpactRating")
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .join(first, "securityAdvisoryInstanceId", "left")
            .select("rank", "securityAdvisoryInstanceId", "devices", "customers", "advisoryId",
                    "securityImpactRating"))


def conflicting_bulletins(spark: SparkSession, base: str) -> DataFrame:
    """Advisory ids whose catalog rows disagree on the rating (null is a value)."""
    sab = Feeds(spark, base).advisory_bulletins
    # a sentinel makes null one distinct value without colliding with real ratings
    rating_key = F.coalesce(F.concat(F.lit("v:"), F.col("securityImpactRating")), F.lit("null"))
    stats = sab.groupBy("securityAdvisoryInstanceId").agg(
        F.countDistinct(rating_key).alias("ratings"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by("securityImpactRating", "seq").alias("first_rating"))
    return stats.where(F.col("ratings") >= 2).select(
        "securityAdvisoryInstanceId", "ratings", "rows", "first_rating")


def approx_advisory_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per tenant, approximate p50/p90/p99 of findings per device, with exact device counts.

    ``percentile_approx`` keeps a bounded sketch per tenant, merged across
    tasks, so a large tenant costs no more memory than a small one.
    """
    sa = Feeds(spark, base).advisories
    per_device = (sa.where(F.col("neInstanceId").isNotNull())
                  .groupBy("customerId", "neInstanceId")
                  .agg(F.count(F.lit(1)).alias("findings")))
    q = F.percentile_approx("findings", [0.5, 0.9, 0.99], accuracy)
    return (per_device.groupBy("customerId")
            .agg(F.count(F.lit(1)).alias("devices"), q.alias("q"))
            .select("customerId", "devices",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


# --- reference SQL (DuckDB) ------------------------------------------------

_PAIRS_CTE = """
w AS (
  SELECT securityAdvisoryInstanceId, count(*) AS nb,
         count(CASE WHEN securityImpactRating = 'Critical' THEN 1 END) AS nc
  FROM advisory_bulletins GROUP BY securityAdvisoryInstanceId),
dev AS (
  SELECT a.customerId, a.neInstanceId,
         CAST(sum(coalesce(w.nb, 1)) AS BIGINT) AS advisories,
         CAST(sum(coalesce(w.nc, 0)) AS BIGINT) AS critical
  FROM advisories a LEFT JOIN w ON a.securityAdvisoryInstanceId = w.securityAdvisoryInstanceId
  WHERE a.neInstanceId IS NOT NULL
  GROUP BY a.customerId, a.neInstanceId)"""

ADVISORY_TOTALS_SQL = """
SELECT customerId, neInstanceId, count(*) AS findings,
       count(DISTINCT securityAdvisoryInstanceId) AS distinct_advisories
FROM advisories WHERE neInstanceId IS NOT NULL
GROUP BY customerId, neInstanceId
"""

ADVISORY_ROLLUP_SQL = f"""
WITH {_PAIRS_CTE}
SELECT customerId, neInstanceId, advisories, critical FROM dev
"""

CRITICAL_COUNTS_SQL = """
SELECT a.customerId, a.neInstanceId, count(*) AS critical
FROM advisories a JOIN advisory_bulletins b
  ON a.securityAdvisoryInstanceId = b.securityAdvisoryInstanceId
WHERE a.neInstanceId IS NOT NULL AND b.securityImpactRating = 'Critical'
GROUP BY a.customerId, a.neInstanceId
"""

CRITICAL_ADVISORIES_SQL = """
SELECT a.customerId, a.seq, b.seq AS bulletinSeq, a.neInstanceId, a.securityAdvisoryInstanceId,
       b.advisoryId, b.cvssBaseScore
FROM advisories a JOIN advisory_bulletins b
  ON a.securityAdvisoryInstanceId = b.securityAdvisoryInstanceId
WHERE b.securityImpactRating = 'Critical'
"""

ADVISORY_SEVERITY_SQL = """
SELECT a.customerId, a.seq, a.neInstanceId, a.securityAdvisoryInstanceId, b.seq AS bulletinSeq,
       b.securityImpactRating
FROM advisories a LEFT JOIN advisory_bulletins b
  ON a.securityAdvisoryInstanceId = b.securityAdvisoryInstanceId
"""

HARDWARE_ADVISORY_COUNTS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT h.customerId, h.seq, h.neInstanceId, dev.advisories, dev.critical
FROM hardware h LEFT JOIN dev
  ON h.customerId = dev.customerId AND h.neInstanceId = dev.neInstanceId
"""

ADVISORIES_WITHOUT_BULLETIN_SQL = """
SELECT a.customerId, a.securityAdvisoryInstanceId, count(*) AS findings,
       count(DISTINCT a.neInstanceId) AS elements
FROM advisories a
WHERE a.securityAdvisoryInstanceId IS NULL
   OR a.securityAdvisoryInstanceId NOT IN (SELECT securityAdvisoryInstanceId FROM advisory_bulletins)
GROUP BY a.customerId, a.securityAdvisoryInstanceId
"""

CUSTOMER_ADVISORY_EXPOSURE_SQL = f"""
WITH {_PAIRS_CTE},
crit AS (SELECT customerId, neInstanceId FROM dev WHERE critical > 0),
exposed AS (
  SELECT h.customerId, count(*) AS exposed_items
  FROM hardware h JOIN crit ON h.customerId = crit.customerId AND h.neInstanceId = crit.neInstanceId
  GROUP BY h.customerId),
per AS (
  SELECT customerId, count(*) AS elements,
         count(CASE WHEN critical > 0 THEN 1 END) AS critical_elements,
         CAST(sum(advisories) AS BIGINT) AS findings,
         CAST(sum(critical) AS BIGINT) AS critical_findings
  FROM dev GROUP BY customerId),
tenants AS (SELECT DISTINCT customerId FROM advisories)
SELECT t.customerId, coalesce(p.elements, 0) AS elements,
       coalesce(p.critical_elements, 0) AS critical_elements,
       coalesce(p.findings, 0) AS findings, coalesce(p.critical_findings, 0) AS critical_findings,
       CAST(coalesce(e.exposed_items, 0) AS BIGINT) AS exposed_items
FROM tenants t LEFT JOIN per p ON t.customerId = p.customerId
LEFT JOIN exposed e ON t.customerId = e.customerId
"""

TOP_CRITICAL_ELEMENTS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT customerId, CAST(rank AS INTEGER) AS rank, neInstanceId, critical, advisories FROM (
  SELECT *, row_number() OVER (PARTITION BY customerId
                               ORDER BY critical DESC, advisories DESC, neInstanceId) AS rank
  FROM dev WHERE critical > 0)
WHERE rank <= 10
"""

TOP_ADVISORIES_SQL = """
WITH s AS (
  SELECT securityAdvisoryInstanceId,
         count(DISTINCT CASE WHEN neInstanceId IS NOT NULL
                             THEN (customerId, neInstanceId) END) AS devices,
         count(DISTINCT customerId) AS customers
  FROM advisories WHERE securityAdvisoryInstanceId IS NOT NULL
  GROUP BY securityAdvisoryInstanceId),
f AS (
  SELECT * FROM advisory_bulletins
  QUALIFY row_number() OVER (PARTITION BY securityAdvisoryInstanceId ORDER BY seq) = 1),
r AS (
  SELECT *, row_number() OVER (ORDER BY devices DESC, securityAdvisoryInstanceId) AS rank FROM s)
SELECT CAST(r.rank AS INTEGER) AS rank, r.securityAdvisoryInstanceId, r.devices, r.customers,
       f.advisoryId, f.securityImpactRating
FROM r LEFT JOIN f ON r.securityAdvisoryInstanceId = f.securityAdvisoryInstanceId
WHERE r.rank <= 20
"""

CONFLICTING_BULLETINS_SQL = """
WITH s AS (
  SELECT securityAdvisoryInstanceId,
         count(DISTINCT coalesce('v:' || securityImpactRating, 'null')) AS ratings,
         count(*) AS rows
  FROM advisory_bulletins GROUP BY securityAdvisoryInstanceId),
f AS (
  SELECT securityAdvisoryInstanceId, securityImpactRating AS first_rating FROM advisory_bulletins
  QUALIFY row_number() OVER (PARTITION BY securityAdvisoryInstanceId ORDER BY seq) = 1)
SELECT s.securityAdvisoryInstanceId, s.ratings, s.rows, f.first_rating
FROM s JOIN f ON s.securityAdvisoryInstanceId = f.securityAdvisoryInstanceId
WHERE s.ratings >= 2
"""
