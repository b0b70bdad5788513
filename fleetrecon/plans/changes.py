"""What changed between two runs of a report, or differs between its two sources."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.operators.dedupe import keep_first
from fleetrecon.operators.joins import catalog_join
from fleetrecon.plans.page_reports import REPORT_FEEDS, full_report_of_records, read_pages, truncated_feeds
from fleetrecon.plans.report import REPORT_COLUMNS
from fleetrecon.plans.reports import full_report_rows
from fleetrecon.session import work_path
from fleetrecon.sources.tables import TENANT_FEEDS, Feeds, read_table

ITEM = ["customerId", "hwInstanceId"]
#: Customers whose rows are picked out of the landed tables by a broadcast list.
CUSTOMER_BROADCAST_ROWS = 1_000_000


def report_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Hardware items added, removed or changed between two runs of the full report.

    Both runs hold customerId, hwInstanceId, seq and the 26 report columns; of
    several rows for an item the lowest seq counts.  An added or removed item
    gives one row, a changed one a row per column that differs.  Null and ''
    are equal, as both are blank in the report.  The runs are matched in one
    join; rows are unfolded only for items that differ.
    """
    def run(df: DataFrame, name: str) -> DataFrame:
        values = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in REPORT_COLUMNS])
        return keep_first(df, ITEM).select(*ITEM, values.alias(name))

    both = run(earlier, "old").join(run(later, "new"), ITEM, "full").where("NOT old <=> new")
    columns = F.array(*[F.lit(c) for c in REPORT_COLUMNS])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    cells = F.filter(F.arrays_zip(columns.alias("report_column"), "old", "new"), lambda x: x["old"] != x["new"])
    nothing = F.array(F.lit(None))  # one row without a column
    rows = both.select(*ITEM, change.alias("change"), F.explode(
        F.when(F.col("old").isNull() | F.col("new").isNull(), nothing).otherwise(cells)).alias("cell"))

    def blank_as_null(name: str):
        return F.nullif(F.col(f"cell.{name}"), F.lit("")).alias(f"{name}_value")

    return rows.select(*ITEM, "change", F.col("cell.report_column").alias("report_column"),
                       blank_as_null("old"), blank_as_null("new"))


def run_cutover_check(spark: SparkSession, base: str, out: str, pages: str = "tenant_pages") -> DataFrame:
    """Compare the full reports made from stored pages and from landed tables, before customers move to the tables.

    Writes two tables: ``out/differences``, which is returned, and
    ``out/cut_short``, the feeds whose pages could be read only in part, as
    these explain many items that only the tables have.  The customers are
    those of the table ``pages``.  Items are matched by the digits of their
    id; one found in a single report gives one row, one found in both a row
    per report column that differs (null and '' are equal).  A customer whose
    pages allow no report has all its items in ``tables only``.
    """
    out, keys = out.rstrip("/"), ("customerId", "seq", "hwInstanceId")
    reading = read_pages(read_table(spark, base, pages), REPORT_FEEDS)
    truncated_feeds(reading).write.mode("overwrite").parquet(f"{out}/cut_short")

    f = Feeds(spark, base)
    of = {name: getattr(f, name) for name in REPORT_FEEDS}
    for name in TENANT_FEEDS:
        of[name] = catalog_join(of[name], reading.customers, ["customerId"], CUSTOMER_BROADCAST_ROWS, how="inner")
    runs = [df.withColumn("hwInstanceId", F.col("hwInstanceId").cast("string")).where("hwInstanceId <> ''")
            for df in (full_report_of_records(reading.records, keys), full_report_rows(**of, keys=keys))]
    names = F.create_map(*[F.lit(x) for x in ("removed", "pages only", "added", "tables only", "changed", "value")])
    (report_changes(*runs).select(*ITEM, names[F.col("change")].alias("difference"), "report_column",
                                  F.col("old_value").alias("pages_value"), F.col("new_value").alias("tables_value"))
     .write.mode("overwrite").parquet(f"{out}/differences"))
    return spark.read.parquet(f"{out}/differences")


def landing_cutover_check(spark: SparkSession, base: str) -> DataFrame:
    """Where the full reports from stored pages and from landed tables differ (see ``run_cutover_check``)."""
    return run_cutover_check(spark, base, work_path(spark, "cutover", uuid.uuid4().hex))
