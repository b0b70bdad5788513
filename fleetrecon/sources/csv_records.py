"""CSV files read back record by record, where quoted fields may hold line breaks.

A large file is split over tasks, and a task cannot tell whether its part of the
file begins inside a quoted field.  Each part therefore counts its quotes and the
records that would end in it either way; the sums over the parts before it (a row
per part) then settle the state and the record number at which it begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(path, record_number, record): every record of the CSV files below ``path``, without its line end.

    Record 0 is a file's first.  Records end with a line feed outside quotes;
    other characters, quotes included, come back as they are.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
             .text(path).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
                                F.monotonically_increasing_id().alias("line"), "value"))
    so_far = Window.partitionBy("path", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # after each line: is a quoted field open, if none was (or one was) open where the part begins
    lines = lines.withColumn("open", F.sum(quotes).over(so_far) % 2)
    lines = lines.withColumn("ended0", F.count_if(F.col("open") == 0).over(so_far)).withColumn(
        "ended1", F.count_if(F.col("open") == 1).over(so_far))
    parts = lines.groupBy("path", "part").agg(F.max_by("open", "line").alias("flips"), F.max("ended0").alias("ended0"),
                                              F.max("ended1").alias("ended1"))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("inside", F.coalesce(F.sum("flips").over(before), F.lit(0)) % 2)
    starts = starts.withColumn("records", F.coalesce(
        F.sum(F.when(F.col("inside") == 0, F.col("ended0")).otherwise(F.col("ended1"))).over(before), F.lit(0)))
    placed = lines.join(starts.select("path", "part", "inside", "records"), ["path", "part"])
    ended = F.when(F.col("inside") == 0, F.col("ended0")).otherwise(F.col("ended1"))
    ends_here = F.col("open") == F.col("inside")
    return (placed.withColumn("record_number", F.col("records") + ended - ends_here.cast("int"))
            .groupBy("path", "record_number")
            .agg(F.sort_array(F.collect_list(F.struct("part", "line", "value"))).alias("lines"))
            .select("path", "record_number", F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("record")))
