"""Landed feed tables: one parquet dataset per feed below a base folder.

Tenant feeds carry ``customerId`` (tenant), ``seq`` (arrival position in the
tenant's feed; lower arrived first) and ``fetchedAt``.  Rows equal in
``customerId`` and ``seq`` are copies of one record.  The two bulletin
catalogs are shared by all tenants and carry ``seq`` without a tenant.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.sources.files import store_of

# The seven feeds of the inventory service, as named in this library.
TENANT_FEEDS = ("hardware", "network_elements", "coverage", "advisories", "eol_notices")
CATALOG_FEEDS = ("advisory_bulletins", "eol_bulletins")
FEEDS = ("hardware", "network_elements", "coverage", "advisories",
         "advisory_bulletins", "eol_notices", "eol_bulletins")

# Fields each feed contributes to the reports, after its keys.
HARDWARE_FIELDS = ["hwInstanceId", "neInstanceId", "serialNumber", "productId", "basePid",
                   "productDescription", "itemDescription", "productFamily", "productType",
                   "ldosDate", "eosmDate"]
ELEMENT_FIELDS = ["neInstanceId", "ipAddress", "hostname", "sysName", "swType", "swVersion",
                  "collectorId", "sysLocation"]
COVERAGE_FIELDS = ["neInstanceId", "serialNumber", "contractNumber", "coverageEndDate",
                   "coverageStatus", "serviceLevel", "serviceProgram"]
ADVISORY_FIELDS = ["neInstanceId", "securityAdvisoryInstanceId", "vulnerabilityStatus"]
ADVISORY_BULLETIN_FIELDS = ["securityAdvisoryInstanceId", "advisoryId", "headline",
                            "securityImpactRating", "cvssBaseScore", "publishedDate"]
EOL_NOTICE_FIELDS = ["hwInstanceId", "hwEolInstanceId"]
EOL_BULLETIN_FIELDS = ["hwEolInstanceId", "bulletinNumber", "endOfSaleDate", "lastDateOfSupport",
                       "eoSwMaintenanceReleasesDate"]

FEED_FIELDS = {
    "hardware": HARDWARE_FIELDS,
    "network_elements": ELEMENT_FIELDS,
    "coverage": COVERAGE_FIELDS,
    "advisories": ADVISORY_FIELDS,
    "advisory_bulletins": ADVISORY_BULLETIN_FIELDS,
    "eol_notices": EOL_NOTICE_FIELDS,
    "eol_bulletins": EOL_BULLETIN_FIELDS,
}


# Declared schemas of the landed tables: reading them needs no footer inference,
# and a table written with extra columns still reads as the library expects.
TABLE_SCHEMAS = {
    "hardware": "customerId bigint, seq bigint, fetchedAt timestamp, hwInstanceId bigint, "
                "neInstanceId bigint, serialNumber string, productId string, basePid string, "
                "productDescription string, itemDescription string, productFamily string, "
                "productType string, ldosDate string, eosmDate string",
    "network_elements": "customerId bigint, seq bigint, fetchedAt timestamp, neInstanceId bigint, "
                        "ipAddress string, hostname string, sysName string, swType string, "
                        "swVersion string, collectorId string, sysLocation string",
    "coverage": "customerId bigint, seq bigint, fetchedAt timestamp, neInstanceId bigint, "
                "serialNumber string, contractNumber string, coverageEndDate string, "
                "coverageStatus string, serviceLevel string, serviceProgram string",
    "advisories": "customerId bigint, seq bigint, fetchedAt timestamp, neInstanceId bigint, "
                  "securityAdvisoryInstanceId bigint, vulnerabilityStatus string",
    "advisory_bulletins": "securityAdvisoryInstanceId bigint, seq bigint, fetchedAt timestamp, "
                          "advisoryId string, headline string, securityImpactRating string, "
                          "cvssBaseScore double, publishedDate string",
    "eol_notices": "customerId bigint, seq bigint, fetchedAt timestamp, hwInstanceId bigint, "
                   "hwEolInstanceId bigint",
    "eol_bulletins": "hwEolInstanceId bigint, seq bigint, fetchedAt timestamp, "
                     "bulletinNumber string, endOfSaleDate string, lastDateOfSupport string, "
                     "eoSwMaintenanceReleasesDate string",
    "feed_pages": "customerId bigint, feed string, page int, fetchedAt timestamp, body string",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Read one landed table; ``columns`` prunes, ``where`` is pushed to the scan."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(base, name))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_stored(spark: SparkSession, base: str, name: str, required: tuple[str, ...] = ()) -> DataFrame:
    """A feed that must have landed, with the declared columns that its table really has.

    ``read_table`` gives nulls for a column that was never stored; here it is
    absent, so that a job can fall back to another column.  Without one of the
    ``required`` columns the feed is refused.
    """
    rows = read_feed(spark, base, name)
    stored = set(spark.read.parquet(table_path(base, name)).columns)
    missing = [c for c in required if c not in stored]
    if missing:
        raise ValueError(f"the {name} feed in {base} lacks {', '.join(missing)}; no report can be made")
    return rows.select(*[c for c in rows.columns if c in stored])


@contextmanager
def listed_together(spark: SparkSession) -> Iterator[None]:
    """Within it, the folders of a table are listed by as many tasks as a shuffle has.

    Spark otherwise starts a task for each folder, which takes longer than the
    listing where every customer has one.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key, None)
    spark.conf.set(key, spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def column_presence(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Per customer, whether any file of its folder ``customerId=<id>`` has each column (``has_<column>``).

    Only the footers of the Parquet files are read, each by the task that gets the file.
    """
    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stored = []
            for uri in b["path"].to_pylist():
                store, at = store_of(uri)
                with store.open_input_file(at) as file:
                    stored.append(set(pq.read_schema(file).names))
            yield pa.RecordBatch.from_arrays([b["customerId"], *[pa.array([c in s for s in stored]) for c in columns]],
                                             names=["customerId", *flags])

    flags = [f"has_{c}" for c in columns]
    with listed_together(spark):
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
                 .load(path).select(F.regexp_extract("path", r"/customerId=(\d+)/", 1).alias("customerId"), "path"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given, as so few bytes would else go to one task
    return (files.where("customerId <> ''").withColumn("customerId", F.col("customerId").cast("bigint"))
            .repartition(tasks, "path").mapInArrow(footers, "customerId bigint, " + ", ".join(f"{f} boolean" for f in flags))
            .groupBy("customerId").agg(*[F.max(f).alias(f) for f in flags]))


def empty_feed(spark: SparkSession, name: str) -> DataFrame:
    """A feed without records, with its declared columns."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed feed; one that never landed counts as empty, but for hardware, which is required."""
    try:
        return read_table(spark, base, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or name not in FEEDS:
            raise
        if name == "hardware":
            raise ValueError(f"the hardware feed never landed in {base}; no report can be made") from error
        return empty_feed(spark, name)


class Feeds:
    """Lazy access to the landed tables below one base folder; feeds that never landed are empty."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_feed(self.spark, self.base, name)

    def table(self, name: str, columns: list[str] | None = None,
              where: Column | None = None) -> DataFrame:
        return read_table(self.spark, self.base, name, columns, where)


def for_customer(customer_id: int) -> Column:
    """Predicate selecting one tenant; parquet statistics skip other tenants."""
    return F.col("customerId") == F.lit(customer_id).cast("bigint")
