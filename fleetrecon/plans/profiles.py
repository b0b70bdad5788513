"""Data-quality profiles of the landed feeds.

They show where the reports' matching rules bite: keys listed more than
once (first arrival discards the rest), null keys (they match each other),
ids that point at nothing, conflicting catalog rows and relisted devices.
Every profile is a grouped aggregate with map-side partial aggregation;
the only joins are anti joins against distinct key sets, after the
source has been reduced to one row per (tenant, id).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.operators.joins import within_rows
from fleetrecon.plans.lookups import CATALOG_BROADCAST_ROWS
from fleetrecon.sources.tables import Feeds, for_customer

# Tenant whose hardware the sample selection reads: the largest tenant.
SAMPLE_TENANT = 100000007


def value_or_null_token(c: Column) -> Column:
    """Text that is distinct for every value and for null, for distinct counts."""
    return F.coalesce(F.concat(F.lit("v:"), c.cast("string")), F.lit("null"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- registered queries ----------------------------------------------------

def items_per_element(spark: SparkSession, base: str) -> DataFrame:
    """Hardware rows, distinct items and distinct serials under each device."""
    hw = Feeds(spark, base).hardware
    return (hw.where(F.col("neInstanceId").isNotNull())
            .groupBy("customerId", "neInstanceId")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.countDistinct("hwInstanceId").alias("distinct_items"),
                 F.countDistinct("serialNumber").alias("serials")))


def duplicate_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Device and contract keys listed under two or more distinct arrivals."""
    f = Feeds(spark, base)
    sources = [("network_elements", f.network_elements, F.col("neInstanceId").cast("string")),
               ("coverage", f.coverage, F.col("serialNumber"))]
    parts = []
    for feed, df, key in sources:
        parts.append(
            df.select("customerId", "seq", key.alias("key_value"))
              .where(F.col("key_value").isNotNull())
              .groupBy("customerId", "key_value")
              .agg(F.countDistinct("seq").alias("listings"), F.min("seq").alias("first_seq"))
              .where(F.col("listings") >= 2)
              .select(F.lit(feed).alias("feed"), "customerId", "key_value", "listings",
                      "first_seq"))
    return union_all(parts)


# Join keys whose nulls the profile counts, as (table, column).
NULL_KEY_COLUMNS = [
    ("hardware", "neInstanceId"), ("hardware", "serialNumber"),
    ("network_elements", "neInstanceId"),
    ("coverage", "serialNumber"), ("coverage", "neInstanceId"),
    ("advisories", "neInstanceId"), ("advisories", "securityAdvisoryInstanceId"),
    ("eol_notices", "hwInstanceId"), ("eol_notices", "hwEolInstanceId"),
]


def null_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant and key column, rows with a null key next to all rows; one scan per table."""
    f = Feeds(spark, base)
    parts = []
    for table in dict.fromkeys(t for t, _ in NULL_KEY_COLUMNS):
        cols = [c for t, c in NULL_KEY_COLUMNS if t == table]
        counts = f.table(table).groupBy("customerId").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            "customerId", "rows",
            F.explode(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("key_column"),
                                         F.col(c).alias("null_rows")) for c in cols])).alias("k"))
        parts.append(stacked.select("customerId", "k.key_column", "k.null_rows", "rows"))
    return union_all(parts).where(F.col("null_rows") > 0)


def _dangling(source: DataFrame, id_col: str, target_ids: DataFrame, per_tenant: bool,
              reference: str) -> DataFrame:
    keys = ["customerId", id_col] if per_tenant else [id_col]
    pre = (source.where(F.col(id_col).isNotNull())
           .groupBy("customerId", id_col).agg(F.count(F.lit(1)).alias("n")))
    targets = target_ids.where(F.col(id_col).isNotNull()).select(*keys).distinct()
    if not per_tenant and within_rows(target_ids, CATALOG_BROADCAST_ROWS):
        targets = F.broadcast(targets)
    orphans = pre.join(targets, keys, "left_anti")
    return (orphans.groupBy("customerId")
            .agg(F.sum("n").cast("bigint").alias("dangling_rows"),
                 F.count(F.lit(1)).alias("dangling_ids"))
            .select("customerId", F.lit(reference).alias("reference"), "dangling_rows",
                    "dangling_ids"))


def dangling_references(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose non-null id has no target row, per tenant and reference."""
    f = Feeds(spark, base)
    ne_ids = f.network_elements.select("customerId", "neInstanceId")
    parts = [
        _dangling(f.hardware, "neInstanceId", ne_ids, True, "hardware.neInstanceId"),
        _dangling(f.advisories, "neInstanceId", ne_ids, True, "advisories.neInstanceId"),
        _dangling(f.eol_notices, "hwInstanceId", f.hardware.select("customerId", "hwInstanceId"),
                  True, "eol_notices.hwInstanceId"),
        _dangling(f.advisories, "securityAdvisoryInstanceId",
                  f.advisory_bulletins.select("securityAdvisoryInstanceId"), False,
                  "advisories.securityAdvisoryInstanceId"),
        _dangling(f.eol_notices, "hwEolInstanceId", f.eol_bulletins.select("hwEolInstanceId"),
                  False, "eol_notices.hwEolInstanceId"),
    ]
    return union_all(parts)


def contract_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Serials carrying two or more distinct contract numbers; the report keeps the first."""
    co = Feeds(spark, base).coverage
    stats = (co.where(F.col("serialNumber").isNotNull())
             .groupBy("customerId", "serialNumber")
             .agg(F.countDistinct("contractNumber").alias("contracts"),
                  F.min_by("contractNumber", "seq").alias("first_contract"),
                  F.countDistinct(F.when(F.col("coverageStatus") == F.lit("ACTIVE"), F.col("seq")))
                   .alias("active_lines")))
    return stats.where(F.col("contracts") >= 2)


def element_relisting_changes(spark: SparkSession, base: str) -> DataFrame:
    """Devices listed again with another address, name or software version."""
    ne = Feeds(spark, base).network_elements
    watched = {"ip": "ipAddress", "hostname": "hostname", "version": "swVersion"}
    stats = (ne.where(F.col("neInstanceId").isNotNull())
             .groupBy("customerId", "neInstanceId")
             .agg(F.countDistinct("seq").alias("listings"),
                  *[F.countDistinct(value_or_null_token(F.col(c))).alias(f"n_{k}")
                    for k, c in watched.items()],
                  F.min_by("ipAddress", "seq").alias("kept_ip"),
                  F.max_by("ipAddress", "seq").alias("latest_ip")))
    changed = [(F.col(f"n_{k}") >= 2).alias(f"{k}_changed") for k in watched]
    out = stats.select("customerId", "neInstanceId", "listings", *changed, "kept_ip", "latest_ip")
    return out.where((F.col("listings") >= 2)
                     & (F.col("ip_changed") | F.col("hostname_changed") | F.col("version_changed")))


ROW_COUNT_FEEDS = ("hardware", "network_elements", "coverage", "advisories", "eol_notices")


def feed_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows (copies included) and distinct arrivals per tenant and feed."""
    f = Feeds(spark, base)
    return union_all([
        getattr(f, name).groupBy("customerId")
         .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("seq").alias("distinct_rows"))
         .select("customerId", F.lit(name).alias("feed"), "rows", "distinct_rows")
        for name in ROW_COUNT_FEEDS])


def feed_head(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Per tenant, the device listings among the first ``n`` arrivals (copies once)."""
    from pyspark.sql import Window
    ne = Feeds(spark, base).network_elements.select(
        "customerId", "seq", "neInstanceId", "hostname", "sysName", "ipAddress")
    # dense_rank keeps copies of one arrival together; the limit runs map-side
    w = Window.partitionBy("customerId").orderBy("seq")
    return (ne.withColumn("__r", F.dense_rank().over(w)).where(F.col("__r") <= n)
            .drop("__r").dropDuplicates(["customerId", "seq"]))


def feed_select(spark: SparkSession, base: str, feed: str = "hardware",
                customer_id: int = SAMPLE_TENANT) -> DataFrame:
    """Every row of one feed for one tenant; the tenant filter reaches the scan."""
    return Feeds(spark, base).table(feed, where=for_customer(customer_id))


def uncovered_hardware(spark: SparkSession, base: str) -> DataFrame:
    """Hardware items (copies once) without any contract line for their exact serial."""
    f = Feeds(spark, base)
    hw = (f.hardware.select("customerId", "seq", "hwInstanceId", "serialNumber", "productId",
                            "productFamily")
          .dropDuplicates(["customerId", "seq"]))
    serials = (f.coverage.where(F.col("serialNumber").isNotNull())
               .select("customerId", "serialNumber").distinct())
    # an item without a serial has no contract line for it: no join, so they do not meet in one task
    named = hw.where(F.col("serialNumber").isNotNull()).join(
        serials, ["customerId", "serialNumber"], "left_anti")
    return named.unionByName(hw.where(F.col("serialNumber").isNull())).select(
        "customerId", "seq", "hwInstanceId", "serialNumber", "productId", "productFamily")


def approx_distinct_serials(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per tenant: hardware rows (exact) and an HyperLogLog++ estimate of distinct serials."""
    hw = Feeds(spark, base).hardware
    return hw.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("serialNumber", rsd).cast("double").alias("serials_estimate"))


# --- reference SQL (DuckDB) ------------------------------------------------

ITEMS_PER_ELEMENT_SQL = """
SELECT customerId, neInstanceId, count(*) AS items, count(DISTINCT hwInstanceId) AS distinct_items,
       count(DISTINCT serialNumber) AS serials
FROM hardware WHERE neInstanceId IS NOT NULL GROUP BY customerId, neInstanceId
"""

DUPLICATE_KEY_PROFILE_SQL = """
SELECT 'network_elements' AS feed, customerId, CAST(neInstanceId AS VARCHAR) AS key_value,
       count(DISTINCT seq) AS listings, min(seq) AS first_seq
FROM network_elements WHERE neInstanceId IS NOT NULL
GROUP BY customerId, neInstanceId HAVING count(DISTINCT seq) >= 2
UNION ALL
SELECT 'coverage' AS feed, customerId, serialNumber AS key_value,
       count(DISTINCT seq) AS listings, min(seq) AS first_seq
FROM coverage WHERE serialNumber IS NOT NULL
GROUP BY customerId, serialNumber HAVING count(DISTINCT seq) >= 2
"""

NULL_KEY_PROFILE_SQL = """
WITH p AS (
  SELECT customerId, 'hardware.neInstanceId' AS key_column,
         count(CASE WHEN neInstanceId IS NULL THEN 1 END) AS null_rows, count(*) AS rows
  FROM hardware GROUP BY customerId
  UNION ALL
  SELECT customerId, 'hardware.serialNumber',
         count(CASE WHEN serialNumber IS NULL THEN 1 END), count(*) FROM hardware GROUP BY customerId
  UNION ALL
  SELECT customerId, 'network_elements.neInstanceId',
         count(CASE WHEN neInstanceId IS NULL THEN 1 END), count(*)
  FROM network_elements GROUP BY customerId
  UNION ALL
  SELECT customerId, 'coverage.serialNumber',
         count(CASE WHEN serialNumber IS NULL THEN 1 END), count(*) FROM coverage GROUP BY customerId
  UNION ALL
  SELECT customerId, 'coverage.neInstanceId',
         count(CASE WHEN neInstanceId IS NULL THEN 1 END), count(*) FROM coverage GROUP BY customerId
  UNION ALL
  SELECT customerId, 'advisories.neInstanceId',
         count(CASE WHEN neInstanceId IS NULL THEN 1 END), count(*) FROM advisories GROUP BY customerId
  UNION ALL
  SELECT customerId, 'advisories.securityAdvisoryInstanceId',
         count(CASE WHEN securityAdvisoryInstanceId IS NULL THEN 1 END), count(*)
  FROM advisories GROUP BY customerId
  UNION ALL
  SELECT customerId, 'eol_notices.hwInstanceId',
         count(CASE WHEN hwInstanceId IS NULL THEN 1 END), count(*) FROM eol_notices GROUP BY customerId
  UNION ALL
  SELECT customerId, 'eol_notices.hwEolInstanceId',
         count(CASE WHEN hwEolInstanceId IS NULL THEN 1 END), count(*)
  FROM eol_notices GROUP BY customerId)
SELECT customerId, key_column, null_rows, rows FROM p WHERE null_rows > 0
"""

DANGLING_REFERENCES_SQL = """
SELECT customerId, 'hardware.neInstanceId' AS reference, count(*) AS dangling_rows,
       count(DISTINCT neInstanceId) AS dangling_ids
FROM hardware h WHERE neInstanceId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM network_elements e WHERE e.customerId = h.customerId AND e.neInstanceId = h.neInstanceId)
GROUP BY customerId
UNION ALL
SELECT customerId, 'advisories.neInstanceId', count(*), count(DISTINCT neInstanceId)
FROM advisories a WHERE neInstanceId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM network_elements e WHERE e.customerId = a.customerId AND e.neInstanceId = a.neInstanceId)
GROUP BY customerId
UNION ALL
SELECT customerId, 'eol_notices.hwInstanceId', count(*), count(DISTINCT hwInstanceId)
FROM eol_notices n WHERE hwInstanceId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM hardware h WHERE h.customerId = n.customerId AND h.hwInstanceId = n.hwInstanceId)
GROUP BY customerId
UNION ALL
SELECT customerId, 'advisories.securityAdvisoryInstanceId', count(*),
       count(DISTINCT securityAdvisoryInstanceId)
FROM advisories a WHERE securityAdvisoryInstanceId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM advisory_bulletins b WHERE b.securityAdvisoryInstanceId = a.securityAdvisoryInstanceId)
GROUP BY customerId
UNION ALL
SELECT customerId, 'eol_notices.hwEolInstanceId', count(*), count(DISTINCT hwEolInstanceId)
FROM eol_notices n WHERE hwEolInstanceId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM eol_bulletins b WHERE b.hwEolInstanceId = n.hwEolInstanceId)
GROUP BY customerId
"""

CONTRACT_CONFLICTS_SQL = """
WITH s AS (
  SELECT customerId, serialNumber, count(DISTINCT contractNumber) AS contracts,
         count(DISTINCT CASE WHEN coverageStatus = 'ACTIVE' THEN seq END) AS active_lines
  FROM coverage WHERE serialNumber IS NOT NULL GROUP BY customerId, serialNumber),
f AS (
  SELECT customerId, serialNumber, contractNumber AS first_contract FROM coverage
  WHERE serialNumber IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, serialNumber ORDER BY seq) = 1)
SELECT s.customerId, s.serialNumber, s.contracts, f.first_contract, s.active_lines
FROM s JOIN f ON s.customerId = f.customerId AND s.serialNumber = f.serialNumber
WHERE s.contracts >= 2
"""

ELEMENT_RELISTING_CHANGES_SQL = """
WITH s AS (
  SELECT customerId, neInstanceId, count(DISTINCT seq) AS listings,
         count(DISTINCT coalesce('v:' || ipAddress, 'null')) >= 2 AS ip_changed,
         count(DISTINCT coalesce('v:' || hostname, 'null')) >= 2 AS hostname_changed,
         count(DISTINCT coalesce('v:' || swVersion, 'null')) >= 2 AS version_changed
  FROM network_elements WHERE neInstanceId IS NOT NULL GROUP BY customerId, neInstanceId),
k AS (
  SELECT customerId, neInstanceId, ipAddress AS kept_ip FROM network_elements
  WHERE neInstanceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1),
l AS (
  SELECT customerId, neInstanceId, ipAddress AS latest_ip FROM network_elements
  WHERE neInstanceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq DESC) = 1)
SELECT s.customerId, s.neInstanceId, s.listings, s.ip_changed, s.hostname_changed,
       s.version_changed, k.kept_ip, l.latest_ip
FROM s JOIN k USING (customerId, neInstanceId) JOIN l USING (customerId, neInstanceId)
WHERE s.listings >= 2 AND (s.ip_changed OR s.hostname_changed OR s.version_changed)
"""

FEED_ROW_COUNTS_SQL = """
SELECT customerId, 'hardware' AS feed, count(*) AS rows, count(DISTINCT seq) AS distinct_rows
FROM hardware GROUP BY customerId
UNION ALL SELECT customerId, 'network_elements', count(*), count(DISTINCT seq)
FROM network_elements GROUP BY customerId
UNION ALL SELECT customerId, 'coverage', count(*), count(DISTINCT seq) FROM coverage GROUP BY customerId
UNION ALL SELECT customerId, 'advisories', count(*), count(DISTINCT seq)
FROM advisories GROUP BY customerId
UNION ALL SELECT customerId, 'eol_notices', count(*), count(DISTINCT seq)
FROM eol_notices GROUP BY customerId
"""

FEED_HEAD_SQL = """
SELECT DISTINCT ON (customerId, seq) customerId, seq, neInstanceId, hostname, sysName, ipAddress
FROM network_elements
QUALIFY dense_rank() OVER (PARTITION BY customerId ORDER BY seq) <= 5
"""

FEED_SELECT_SQL = """
SELECT * FROM hardware WHERE customerId = 100000007
"""

UNCOVERED_HARDWARE_SQL = """
SELECT DISTINCT customerId, seq, hwInstanceId, serialNumber, productId, productFamily
FROM hardware h
WHERE serialNumber IS NULL OR NOT EXISTS (
  SELECT 1 FROM coverage c WHERE c.customerId = h.customerId AND c.serialNumber = h.serialNumber)
"""
