"""Relational tables over JDBC, read in parallel partitions.

``jdbc_table`` splits the read on a numeric column into ``partitions``
ranges; Spark's partition predicates cover every value exactly once (the
first range also takes nulls and values below the lower bound, the last
takes values above the upper bound), so no row is lost or doubled at the
bounds.  When the bounds are not given they are read from the table with
one ``MIN``/``MAX`` query that the database answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """(min, max) of ``column``, computed by the database."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = (spark.read.format("jdbc").option("url", url).option("query", query)
           .options(**(properties or {})).load().first())
    return (row["lo"] if row else None), (row["hi"] if row else None)


def jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
               partitions: int, lower: int | None = None, upper: int | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range reads on ``partition_column``."""
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, partition_column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.options(**(properties or {}))
    if lower is None or upper is None or upper <= lower or partitions <= 1:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(int(lower)))
            .option("upperBound", str(int(upper) + 1))
            .option("numPartitions", str(partitions))
            .load())


def table_row_count(spark: SparkSession, url: str, table: str, partition_column: str,
                    partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """One row (table_name, row_count) counted over a partitioned read of ``table``."""
    rows = jdbc_table(spark, url, table, partition_column, partitions, properties=properties)
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count")
