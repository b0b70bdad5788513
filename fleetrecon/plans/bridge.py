"""The element-to-serial bridge.

Hardware rows and contract lines both name a network element and a serial.
The bridge keeps one serial per element: hardware outranks contracts, then
the lowest ``seq`` wins.  Contract lines are taken before any removal of
repeated serials, so a line that the contract lookup later drops can still
bridge an element.  Elements then reach hardware through the serial, which
can repeat an item when two elements share a serial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.operators.columns import drop_null_keys
from fleetrecon.operators.dedupe import keep_first
from fleetrecon.operators.joins import lookup_join
from fleetrecon.operators.union import priority_union
from fleetrecon.plans.lookups import first_elements
from fleetrecon.sources.tables import Feeds

BRIDGE_SOURCES = ("hardware", "coverage")  # in priority order


def candidate_pairs(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """(tenant, element, serial) pairs with both ids present, ranked by source."""
    pairs = [drop_null_keys(df, ["neInstanceId", "serialNumber"])
             .select("customerId", "seq", "neInstanceId", "serialNumber")
             for df in (hardware, coverage)]
    return priority_union(pairs, list(BRIDGE_SOURCES))


def id_bridge_of(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """One serial per (tenant, element): hardware first, then lowest seq."""
    pairs = candidate_pairs(hardware, coverage)
    return keep_first(pairs, ["customerId", "neInstanceId"], order=["rank", "seq"]).select(
        "customerId", "neInstanceId", "serialNumber", "source")


def bridged_devices(network_elements: DataFrame, bridge: DataFrame) -> DataFrame:
    """First listing of each bridged element, with the bridge's serial."""
    dev = first_elements(network_elements.where(F.col("neInstanceId").isNotNull()))
    return dev.join(bridge.select("customerId", "neInstanceId", "serialNumber"),
                    ["customerId", "neInstanceId"], "inner")


# --- registered queries ----------------------------------------------------

def bridge_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Every element-to-serial pair offered by hardware, then by contracts."""
    feeds = Feeds(spark, base)
    return candidate_pairs(feeds.hardware, feeds.coverage).select(
        "customerId", "source", "rank", "seq", "neInstanceId", "serialNumber")


def id_bridge(spark: SparkSession, base: str) -> DataFrame:
    """One serial per network element, preferring hardware over contracts."""
    feeds = Feeds(spark, base)
    return id_bridge_of(feeds.hardware, feeds.coverage)


def bridged_elements(spark: SparkSession, base: str) -> DataFrame:
    """Devices that gain a serial through the bridge; others are dropped."""
    feeds = Feeds(spark, base)
    dev = bridged_devices(feeds.network_elements, id_bridge_of(feeds.hardware, feeds.coverage))
    return dev.select("customerId", "neInstanceId", "serialNumber",
                      F.col("seq").alias("elementSeq"), "ipAddress", "hostname", "sysName",
                      "swType", "swVersion")


def unbridged_elements(spark: SparkSession, base: str) -> DataFrame:
    """Devices the bridge cannot link to any serial (absent from the bridged report)."""
    feeds = Feeds(spark, base)
    candidates = (candidate_pairs(feeds.hardware, feeds.coverage)
                  .select("customerId", "neInstanceId").distinct())
    dev = first_elements(feeds.network_elements.where(F.col("neInstanceId").isNotNull()))
    return (dev.join(candidates, ["customerId", "neInstanceId"], "left_anti")
            .select("customerId", "neInstanceId", "seq", "hostname", "sysName", "ipAddress"))


def hardware_bridged_network(spark: SparkSession, base: str) -> DataFrame:
    """Each hardware row with the network attributes of every device bridged to its serial.

    An item whose serial two devices share appears twice; an item without a
    bridged device keeps one row with empty device fields.
    """
    feeds = Feeds(spark, base)
    devices = bridged_devices(feeds.network_elements,
                              id_bridge_of(feeds.hardware, feeds.coverage)).select(
        "customerId", "serialNumber", F.col("neInstanceId").alias("bridgedElementId"),
        F.col("seq").alias("elementSeq"), "ipAddress", "hostname", "sysName", "swType",
        "swVersion")
    hw = feeds.hardware.select("customerId", "seq", "hwInstanceId", "serialNumber")
    return lookup_join(hw, devices, ["customerId", "serialNumber"], null_safe=False)


def serial_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Serials the bridge gives to two or more listed devices, with their item counts."""
    feeds = Feeds(spark, base)
    bridge = id_bridge_of(feeds.hardware, feeds.coverage)
    listed = (feeds.network_elements.where(F.col("neInstanceId").isNotNull())
              .select("customerId", "neInstanceId").distinct())
    shared = (bridge.join(listed, ["customerId", "neInstanceId"], "inner")
              .groupBy("customerId", "serialNumber")
              .agg(F.count(F.lit(1)).alias("devices"))
              .where(F.col("devices") >= 2))
    items = (feeds.hardware.where(F.col("serialNumber").isNotNull())
             .groupBy("customerId", "serialNumber").agg(F.count(F.lit(1)).alias("hardware_rows")))
    return (shared.join(items, ["customerId", "serialNumber"], "left")
            .select("customerId", "serialNumber", "devices",
                    F.coalesce("hardware_rows", F.lit(0)).cast("bigint").alias("hardware_rows")))


# --- reference SQL (DuckDB) ------------------------------------------------

_BRIDGE_CTE = """
cand AS (
  SELECT customerId, 'hardware' AS source, 0 AS rank, seq, neInstanceId, serialNumber
  FROM hardware WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL
  UNION ALL
  SELECT customerId, 'coverage' AS source, 1 AS rank, seq, neInstanceId, serialNumber
  FROM coverage WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL),
bridge AS (
  SELECT customerId, neInstanceId, serialNumber, source FROM cand
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY rank, seq) = 1)"""

BRIDGE_CANDIDATES_SQL = """
SELECT customerId, 'hardware' AS source, CAST(0 AS INTEGER) AS rank, seq, neInstanceId, serialNumber
FROM hardware WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL
UNION ALL
SELECT customerId, 'coverage' AS source, CAST(1 AS INTEGER) AS rank, seq, neInstanceId, serialNumber
FROM coverage WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL
"""

ID_BRIDGE_SQL = f"""
WITH {_BRIDGE_CTE}
SELECT customerId, neInstanceId, serialNumber, source FROM bridge
"""

BRIDGED_ELEMENTS_SQL = f"""
WITH {_BRIDGE_CTE},
dev AS (
  SELECT * FROM network_elements WHERE neInstanceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1)
SELECT d.customerId, d.neInstanceId, b.serialNumber, d.seq AS elementSeq, d.ipAddress,
       d.hostname, d.sysName, d.swType, d.swVersion
FROM dev d JOIN bridge b ON d.customerId = b.customerId AND d.neInstanceId = b.neInstanceId
"""

UNBRIDGED_ELEMENTS_SQL = """
WITH cand AS (
  SELECT customerId, neInstanceId FROM hardware
  WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL
  UNION
  SELECT customerId, neInstanceId FROM coverage
  WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL),
dev AS (
  SELECT * FROM network_elements WHERE neInstanceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1)
SELECT d.customerId, d.neInstanceId, d.seq, d.hostname, d.sysName, d.ipAddress
FROM dev d ANTI JOIN cand c ON d.customerId = c.customerId AND d.neInstanceId = c.neInstanceId
"""

HARDWARE_BRIDGED_NETWORK_SQL = f"""
WITH {_BRIDGE_CTE},
dev AS (
  SELECT * FROM network_elements WHERE neInstanceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1),
bd AS (
  SELECT d.customerId, b.serialNumber, d.neInstanceId AS bridgedElementId, d.seq AS elementSeq,
         d.ipAddress, d.hostname, d.sysName, d.swType, d.swVersion
  FROM dev d JOIN bridge b ON d.customerId = b.customerId AND d.neInstanceId = b.neInstanceId)
SELECT h.customerId, h.seq, h.hwInstanceId, h.serialNumber, bd.bridgedElementId, bd.elementSeq,
       bd.ipAddress, bd.hostname, bd.sysName, bd.swType, bd.swVersion
FROM hardware h LEFT JOIN bd ON h.customerId = bd.customerId AND h.serialNumber = bd.serialNumber
"""

SERIAL_FANOUT_SQL = f"""
WITH {_BRIDGE_CTE},
listed AS (SELECT DISTINCT customerId, neInstanceId FROM network_elements
           WHERE neInstanceId IS NOT NULL),
shared AS (
  SELECT b.customerId, b.serialNumber, count(*) AS devices
  FROM bridge b JOIN listed l ON b.customerId = l.customerId AND b.neInstanceId = l.neInstanceId
  GROUP BY b.customerId, b.serialNumber HAVING count(*) >= 2)
SELECT s.customerId, s.serialNumber, s.devices,
       (SELECT count(*) FROM hardware h
        WHERE h.customerId = s.customerId AND h.serialNumber = s.serialNumber) AS hardware_rows
FROM shared s
"""
