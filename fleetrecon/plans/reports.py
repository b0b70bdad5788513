"""The full and bridged asset reports, and jobs built on them.

Full report: one row per hardware row (copies kept).  Per tenant, the item
takes the first listing of its element (null matching null), that
element's advisory counts, the first contract line of its serial (null
matching null) and the dates of its first end-of-life notice.  The element
listing and the advisory counts share the element key, so they are merged
into one device lookup first and the hardware rows are shuffled once per
key (element, serial, item) instead of once per lookup.

Bridged report: devices reach hardware through the element-to-serial
bridge, so an item yields one row per bridged device with its serial (or
one row without a device).  Devices and the contract share the serial key
and are merged into one lookup before the single hardware join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.operators.columns import select_present, select_strict
from fleetrecon.operators.joins import customer_join, lookup_join
from fleetrecon.plans.advisories import device_advisory_counts
from fleetrecon.plans.bridge import bridged_devices, id_bridge_of
from fleetrecon.plans.lookups import (CONTRACT_COLUMNS, ELEMENT_COLUMNS, eol_dates_of,
                                      first_contracts, first_elements)
from fleetrecon.plans.report import (BRIDGED_REPORT_FIELDS, FULL_REPORT_FIELDS, column_fallback,
                                     conform, device_name)
from fleetrecon.sources.tables import (FEEDS, Feeds, column_presence, empty_feed, listed_together,
                                       read_feed, read_stored, table_path)

# Hardware columns each report needs, then the ones it uses when present.
FULL_HARDWARE_KEYS = ["customerId", "seq", "hwInstanceId", "neInstanceId", "serialNumber"]
FULL_HARDWARE_OPTIONAL = ["productId", "basePid", "productDescription", "productFamily",
                          "productType"]
BRIDGED_HARDWARE_KEYS = ["customerId", "seq", "neInstanceId", "serialNumber"]
BRIDGED_HARDWARE_OPTIONAL = ["basePid", "productId", "itemDescription", "productFamily",
                             "productType", "ldosDate", "eosmDate"]


def report_hardware(hardware: DataFrame, keys: list[str], optional: list[str],
                    product_id: list[str]) -> DataFrame:
    """Hardware columns a report reads; Product ID from the first of ``product_id`` that exists.

    The fallback is by column, not by value: a null in an existing column
    stays null.
    """
    select_strict(hardware, keys, "hardware")
    hw = select_present(hardware, [*keys, *optional])
    return hw.withColumn("__product_id", column_fallback(hw, product_id))


def device_lookup(elements: DataFrame, counts: DataFrame) -> DataFrame:
    """Per (tenant, element): first listing fields and advisory counts, either may be absent.

    ``elements`` is unique per key (null key one row per tenant); ``counts``
    is unique per non-null key.  A plain equi-join suffices: the null-key
    listing has no counts and comes out unmatched, as it should.  Both sides
    are already hash-partitioned on (customerId, neInstanceId) by their
    dedupe and aggregation, so the join adds no shuffle.
    """
    return elements.join(counts, ["customerId", "neInstanceId"], "full")


def full_report_rows(hardware: DataFrame, network_elements: DataFrame, coverage: DataFrame,
                     advisories: DataFrame, advisory_bulletins: DataFrame,
                     eol_notices: DataFrame, eol_bulletins: DataFrame,
                     tenant_catalogs: bool = False, keys: tuple[str, ...] = ("customerId", "seq")) -> DataFrame:
    """The full report (``keys`` of the hardware and the 26 columns) from the seven feeds.

    Inputs need the landed-table columns; extra columns are ignored.
    ``tenant_catalogs`` reads both bulletin catalogs per tenant (they then
    carry customerId) instead of one catalog shared by all tenants.
    """
    hw = report_hardware(hardware, FULL_HARDWARE_KEYS, FULL_HARDWARE_OPTIONAL,
                         ["productId", "basePid"])
    elements = first_elements(network_elements).select("customerId", "neInstanceId",
                                                       *ELEMENT_COLUMNS)
    counts = device_advisory_counts(advisories, advisory_bulletins, tenant_catalogs)
    devices = device_lookup(elements, counts)
    contracts = first_contracts(coverage).select("customerId", "serialNumber", *CONTRACT_COLUMNS)
    eol = eol_dates_of(eol_notices, eol_bulletins, tenant_catalogs)

    # narrow lookups first, as each join moves the columns of those before it
    joined = lookup_join(hw, eol, ["customerId", "hwInstanceId"])
    joined = lookup_join(joined, contracts, ["customerId", "serialNumber"])
    joined = lookup_join(joined, devices, ["customerId", "neInstanceId"])
    joined = joined.withColumn("Name", device_name(F.col("hostname"), F.col("sysName")))
    return conform(joined, FULL_REPORT_FIELDS, list(keys))


def bridged_report_rows(hardware: DataFrame, network_elements: DataFrame,
                        coverage: DataFrame, bridge: DataFrame | None = None) -> DataFrame:
    """The bridged report (customerId, seq, bridgedElementId and the 26 columns).

    Pass ``bridge`` (see ``id_bridge_of``) where the rows given are not all that link devices to serials.
    """
    hw = report_hardware(hardware, BRIDGED_HARDWARE_KEYS, BRIDGED_HARDWARE_OPTIONAL,
                         ["basePid", "productId"]).drop("neInstanceId")
    bridge = id_bridge_of(hardware, coverage) if bridge is None else bridge
    devices = bridged_devices(network_elements, bridge).select(
        "customerId", "serialNumber", F.col("neInstanceId").alias("bridgedElementId"),
        "ipAddress", "hostname", "sysName", "swType", "swVersion")
    contracts = first_contracts(coverage).select("customerId", "serialNumber", *CONTRACT_COLUMNS)
    by_serial = serial_lookup(devices, contracts)
    joined = lookup_join(hw, by_serial, ["customerId", "serialNumber"])
    joined = joined.withColumn("Name", device_name(F.col("hostname"), F.col("sysName")))
    return conform(joined, BRIDGED_REPORT_FIELDS, ["customerId", "seq", "bridgedElementId"])


def serial_lookup(devices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per (tenant, serial): each bridged device with the serial's first contract.

    A serial with a contract and no device gives one row without device
    fields; a serial with devices and no contract gives its device rows.
    Devices always have a serial, so the null-serial contract comes out
    unmatched from a plain equi-join and still matches null-serial items
    in the hardware lookup.
    """
    return devices.join(contracts, ["customerId", "serialNumber"], "full")


def report_hardware_of(spark: SparkSession, base: str) -> DataFrame:
    """The landed hardware with its stored columns; refused if it never landed or has no serial numbers."""
    return read_stored(spark, base, "hardware", required=("serialNumber",))


def ready_hardware(hardware: DataFrame, flags: DataFrame, prefer: str, other: str) -> DataFrame:
    """Hardware of tenants that carry serialNumber; ``prefer`` holds the product id.

    ``flags`` says per tenant whether its feed has the fields serialNumber and
    ``prefer`` (``has_<field>``).  A tenant without the preferred field gets the
    other one; a null in a field that exists stays null.
    """
    flags = flags.where(F.col("has_serialNumber")).select("customerId", f"has_{prefer}")
    hw = customer_join(hardware, flags, how="inner")
    chosen = F.when(F.col(f"has_{prefer}"), F.col(prefer)).otherwise(F.col(other))
    return hw.withColumn(prefer, chosen).drop(f"has_{prefer}")


def refused_for_columns(flags: DataFrame) -> DataFrame:
    """Tenants whose stored hardware has no serialNumber column, with the missing column."""
    return flags.where(~F.col("has_serialNumber")).select(
        "customerId", F.lit("no_serialNumber_column").alias("reason"), F.lit("serialNumber").alias("missing_column"))


def hardware_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant folder of the hardware table, which of the deciding columns are stored."""
    return column_presence(spark, table_path(base, "hardware"), ["serialNumber", "productId"])


def mixed_columns_report(spark: SparkSession, base: str) -> DataFrame:
    """The full report where tenants are stored apart, in ``customerId=<id>`` folders with different columns.

    What a tenant's table lacks is decided for that tenant alone: Product ID
    falls back to basePid, other fields stay blank, and a tenant without the
    serialNumber column gets no rows (see ``refused_for_columns``).
    """
    with listed_together(spark):
        hardware, *others = [read_feed(spark, base, name) for name in FEEDS]
    hardware = ready_hardware(hardware, hardware_columns(spark, base), "productId", "basePid")
    return full_report_rows(hardware, *others)


# --- registered queries ----------------------------------------------------

def full_report(spark: SparkSession, base: str) -> DataFrame:
    """The full 26-column asset report per tenant, one row per hardware row."""
    f = Feeds(spark, base)
    return full_report_rows(report_hardware_of(spark, base), f.network_elements, f.coverage, f.advisories,
                            f.advisory_bulletins, f.eol_notices, f.eol_bulletins)


LATE_FEEDS = ("advisories", "advisory_bulletins", "eol_notices", "eol_bulletins")


def onboarding_report(spark: SparkSession, base: str) -> DataFrame:
    """The full report of customers whose advisory and end-of-life feeds have not landed yet.

    Only hardware, devices and contracts are read; advisory counts and support dates stay blank.
    """
    f = Feeds(spark, base)
    return full_report_rows(report_hardware_of(spark, base), f.network_elements, f.coverage,
                            *[empty_feed(spark, name) for name in LATE_FEEDS])


def bridged_report(spark: SparkSession, base: str) -> DataFrame:
    """The bridged 26-column report per tenant, one row per item and bridged device."""
    f = Feeds(spark, base)
    return bridged_report_rows(report_hardware_of(spark, base), f.network_elements, f.coverage)


def report_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant, full-report rows lacking a name, contract, advisory counts or support date."""
    rows = full_report(spark, base)
    return rows.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Name").isNull()).alias("no_name"),
        F.count_if(F.col("Contract_Number").isNull()).alias("no_contract"),
        F.count_if(F.col("Advisories").isNull()).alias("no_advisories"),
        F.count_if(F.col("Last_Date_of_Support").isNull()).alias("no_support_date"))


def report_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Items whose device name, address or contract differ between the two reports.

    Both reports are keyed by (customerId, seq); the bridged report can hold
    several rows per item (one per bridged device), and each is compared
    with the item's full-report row.  Text is compared exactly, null equal
    to null.  ``differs`` lists the disagreeing fields.
    """
    f = Feeds(spark, base)
    hardware = f.hardware.dropDuplicates(["customerId", "seq"])
    # counts and support dates are not compared, so those feeds need no scan
    full = full_report_rows(hardware, f.network_elements, f.coverage,
                            *[empty_feed(spark, name) for name in LATE_FEEDS]).select(
        "customerId", "seq", "Serial_Number", F.col("Name").alias("full_name"),
        F.col("IP_Address").alias("full_ip"), F.col("Contract_Number").alias("full_contract"))
    bridged = bridged_report_rows(hardware, f.network_elements, f.coverage).select(
        "customerId", "seq", "bridgedElementId", F.col("Name").alias("bridged_name"),
        F.col("IP_Address").alias("bridged_ip"),
        F.col("Contract_Number").alias("bridged_contract"))
    both = full.join(bridged, ["customerId", "seq"], "inner")
    checks = {"name": ("full_name", "bridged_name"),
              "ip_address": ("full_ip", "bridged_ip"),
              "contract": ("full_contract", "bridged_contract")}
    flags = [F.when(~F.col(a).eqNullSafe(F.col(b)), F.lit(k)) for k, (a, b) in checks.items()]
    return (both.withColumn("differs", F.concat_ws(",", *flags))
            .where(F.col("differs") != "")
            .select("customerId", "seq", "Serial_Number", "bridgedElementId", "differs",
                    "full_name", "bridged_name", "full_ip", "bridged_ip", "full_contract",
                    "bridged_contract"))


# --- reference SQL (DuckDB) ------------------------------------------------

FULL_REPORT_SQL = """
WITH dev AS (
  SELECT * FROM network_elements
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1),
con AS (
  SELECT * FROM coverage
  QUALIFY row_number() OVER (PARTITION BY customerId, serialNumber ORDER BY seq) = 1),
pairs AS (
  SELECT a.customerId, a.neInstanceId, b.securityImpactRating
  FROM advisories a LEFT JOIN advisory_bulletins b
    ON a.securityAdvisoryInstanceId = b.securityAdvisoryInstanceId
  WHERE a.neInstanceId IS NOT NULL),
cnt AS (
  SELECT customerId, neInstanceId, count(*) AS advisories,
         count(CASE WHEN securityImpactRating = 'Critical' THEN 1 END) AS critical
  FROM pairs GROUP BY customerId, neInstanceId),
n AS (
  SELECT * FROM eol_notices
  QUALIFY row_number() OVER (PARTITION BY customerId, hwInstanceId ORDER BY seq) = 1),
b AS (
  SELECT * FROM eol_bulletins
  QUALIFY row_number() OVER (PARTITION BY hwEolInstanceId ORDER BY seq) = 1),
eol AS (
  SELECT n.customerId, n.hwInstanceId, b.lastDateOfSupport, b.eoSwMaintenanceReleasesDate
  FROM n LEFT JOIN b ON n.hwEolInstanceId = b.hwEolInstanceId)
SELECT h.customerId, h.seq,
       'Connected' AS Telemetry,
       CASE WHEN d.hostname IS NOT NULL AND d.hostname <> '' THEN d.hostname ELSE d.sysName END AS Name,
       h.productId AS Product_ID,
       h.productDescription AS Product_Description,
       cnt.advisories AS Advisories,
       cnt.critical AS Critical_Security_Advisories,
       d.sysLocation AS Location,
       c.coverageStatus AS Coverage_Status,
       d.swType AS Software_Type,
       d.swVersion AS Software_Release,
       d.ipAddress AS IP_Address,
       CAST(NULL AS VARCHAR) AS Asset_Groups,
       c.contractNumber AS Contract_Number,
       d.collectorId AS Managed_By,
       c.coverageEndDate AS Coverage_End_Date,
       c.serviceLevel AS Support_Coverage,
       c.serviceProgram AS CX_Level,
       eol.lastDateOfSupport AS Last_Date_of_Support,
       eol.eoSwMaintenanceReleasesDate AS End_of_Software_maintenance,
       CAST(NULL AS VARCHAR) AS Last_Scan,
       h.productFamily AS Product_Family,
       h.productType AS Product_Type,
       CAST(NULL AS VARCHAR) AS Role,
       h.serialNumber AS Serial_Number,
       'Hardware' AS Asset_Type,
       CAST(NULL AS VARCHAR) AS Sales_Order_Number
FROM hardware h
LEFT JOIN dev d ON h.customerId = d.customerId AND h.neInstanceId IS NOT DISTINCT FROM d.neInstanceId
LEFT JOIN cnt ON h.customerId = cnt.customerId AND h.neInstanceId = cnt.neInstanceId
LEFT JOIN con c ON h.customerId = c.customerId AND h.serialNumber IS NOT DISTINCT FROM c.serialNumber
LEFT JOIN eol ON h.customerId = eol.customerId AND h.hwInstanceId = eol.hwInstanceId
"""

BRIDGED_REPORT_SQL = """
WITH cand AS (
  SELECT customerId, 0 AS rank, seq, neInstanceId, serialNumber
  FROM hardware WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL
  UNION ALL
  SELECT customerId, 1 AS rank, seq, neInstanceId, serialNumber
  FROM coverage WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL),
bridge AS (
  SELECT customerId, neInstanceId, serialNumber FROM cand
  QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY rank, seq) = 1),
dev AS (
  SELECT e.*, b.serialNumber FROM (
    SELECT * FROM network_elements WHERE neInstanceId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerId, neInstanceId ORDER BY seq) = 1) e
  JOIN bridge b ON e.customerId = b.customerId AND e.neInstanceId = b.neInstanceId),
con AS (
  SELECT * FROM coverage
  QUALIFY row_number() OVER (PARTITION BY customerId, serialNumber ORDER BY seq) = 1)
SELECT h.customerId, h.seq, d.neInstanceId AS bridgedElementId,
       'Connected' AS Telemetry,
       CASE WHEN d.hostname IS NOT NULL AND d.hostname <> '' THEN d.hostname ELSE d.sysName END AS Name,
       h.basePid AS Product_ID,
       h.itemDescription AS Product_Description,
       CAST(NULL AS BIGINT) AS Advisories,
       CAST(NULL AS BIGINT) AS Critical_Security_Advisories,
       CAST(NULL AS VARCHAR) AS Location,
       c.coverageStatus AS Coverage_Status,
       d.swType AS Software_Type,
       d.swVersion AS Software_Release,
       d.ipAddress AS IP_Address,
       CAST(NULL AS VARCHAR) AS Asset_Groups,
       c.contractNumber AS Contract_Number,
       CAST(NULL AS VARCHAR) AS Managed_By,
       c.coverageEndDate AS Coverage_End_Date,
       c.serviceLevel AS Support_Coverage,
       CAST(NULL AS VARCHAR) AS CX_Level,
       h.ldosDate AS Last_Date_of_Support,
       h.eosmDate AS End_of_Software_maintenance,
       CAST(NULL AS VARCHAR) AS Last_Scan,
       h.productFamily AS Product_Family,
       h.productType AS Product_Type,
       CAST(NULL AS VARCHAR) AS Role,
       h.serialNumber AS Serial_Number,
       'Hardware' AS Asset_Type,
       CAST(NULL AS VARCHAR) AS Sales_Order_Number
FROM hardware h
LEFT JOIN dev d ON h.customerId = d.customerId AND h.serialNumber = d.serialNumber
LEFT JOIN con c ON h.customerId = c.customerId AND h.serialNumber IS NOT DISTINCT FROM c.serialNumber
"""

REPORT_COMPLETENESS_SQL = f"""
WITH r AS ({FULL_REPORT_SQL})
SELECT customerId, count(*) AS rows,
       count(CASE WHEN Name IS NULL THEN 1 END) AS no_name,
       count(CASE WHEN Contract_Number IS NULL THEN 1 END) AS no_contract,
       count(CASE WHEN Advisories IS NULL THEN 1 END) AS no_advisories,
       count(CASE WHEN Last_Date_of_Support IS NULL THEN 1 END) AS no_support_date
FROM r GROUP BY customerId
"""
