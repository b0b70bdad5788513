"""Restart-safe sinks for ``foreachBatch``.

A ``BatchLog`` is a parquet table with one folder per micro-batch
(``batch=<id>``).  Writing a batch overwrites only its own folder, so a
batch replayed after a failure or restart replaces its earlier attempt
instead of adding to it: with the stream's checkpoint this gives
exactly-once results.

A ``KeyedTable`` holds the current rows of each key.  Batches only write
what they change; now and then the current rows are written as a new base,
so a read merges one base with the changes since, not the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.operators.joins import lookup_join

BATCH_COL = "batch"


class BatchLog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COL}={batch_id}"

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Write (or rewrite, on replay) the rows of one micro-batch.

        ``partition_by`` splits the batch folder further (for example by
        tenant), so readers that select a few tenants prune the rest.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.batch_path(batch_id))

    def exists(self, spark: SparkSession) -> bool:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def rows(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Every row written so far, with its batch id."""
        reader = spark.read
        if schema and not self.exists(spark):
            return spark.createDataFrame([], schema + f", {BATCH_COL} bigint")
        return reader.parquet(self.path)

    def last_complete(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The highest batch that was written completely, below ``before`` if given."""
        if not self.exists(spark):
            return None
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        done = fs.globStatus(path(f"{self.path}/{BATCH_COL}=*/_SUCCESS"))
        ids = [int(f.getPath().getParent().getName().partition("=")[2]) for f in done]
        return max((i for i in ids if before is None or i < before), default=None)


class KeyedTable:
    """The current rows of each key: all rows that the latest batch naming the key wrote for it.

    ``schema`` is the table's, ``keys`` may be null.  Where the schema has a
    boolean column ``gone``, a row with it removes its key.  Once the changes
    since the last base outnumber half of its rows, the next base is written,
    so a changed row is rewritten a few times at most, and a read never sees
    more than one and a half times the table.  A base counts from the moment
    it is complete.  Older folders stay, for readers that still use them.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: str):
        self.keys, self.schema = list(keys), schema
        self.base, self.changes = BatchLog(f"{path.rstrip('/')}/base"), BatchLog(f"{path.rstrip('/')}/changes")

    def _parts(self, spark: SparkSession, base_before: int | None, before: int | None) -> tuple[DataFrame, DataFrame]:
        """The last base below one batch, and the changes since it below another."""
        base, batch = self.base.last_complete(spark, base_before), F.col(BATCH_COL)
        changes = self.changes.rows(spark, self.schema).where(batch > (-1 if base is None else base))
        return (self.base.rows(spark, self.schema).where(batch == base if base is not None else F.lit(False)),
                changes if before is None else changes.where(batch < before))

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current rows, or those before a batch; a base without later changes is read as it is."""
        base, last = self.base.last_complete(spark, before), self.changes.last_complete(spark, before)
        if base is not None and (last is None or last <= base):
            return self.base.rows(spark, self.schema).where(F.col(BATCH_COL) == base).drop(BATCH_COL)
        return self._merged(*self._parts(spark, before, before))

    def _merged(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        rows = base.unionByName(changes)
        newest = rows.groupBy(*self.keys).agg(F.max(BATCH_COL).alias("__newest"))
        current = lookup_join(rows, newest, self.keys, how="inner").where(F.col(BATCH_COL) == F.col("__newest"))
        if "gone" in current.columns:
            current = current.where("gone IS NOT TRUE")
        return current.drop(BATCH_COL, "__newest")

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Take a batch's rows, one version of each key and none ``gone``, in place of the whole table."""
        self.base.write(df, batch_id)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Take a batch's rows in place of those their keys had; a replay replaces its earlier attempt."""
        spark = df.sparkSession
        self.changes.write(df, batch_id)
        base, changes = self._parts(spark, batch_id, batch_id + 1)
        replayed = self.base.last_complete(spark, batch_id + 1) == batch_id
        if replayed or 2 * changes.count() > base.count():
            self.base.write(self._merged(base, changes), batch_id)
