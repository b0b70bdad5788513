"""One CSV file per customer in the report dialect, however large.

Rows are formatted by ``fleetrecon.functions.csv`` and written with the text
writer, so the file bytes equal the formatted lines (Spark's own CSV writer
would turn a CR inside a quoted value into LF).  Rows are dealt out by ranges
of customer and order, so a large customer is sorted and written by many tasks
as parts whose names follow the order; then one task per customer appends the
parts to its file as a stream.  The header row sorts first.  Rows that tie in
the order columns follow their text, so a rerun writes the same bytes.

Folders and files are stamped with the run time as ``YYYYMMDD_HHMMSS``.
"""

from __future__ import annotations

import datetime as dt
import shutil
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetrecon.functions.csv import csv_header, csv_line
from fleetrecon.session import remove_table
from fleetrecon.sources.files import store_of

_ORDER = "__order"
_HEADER_FIRST = -(2 ** 63)  # sorts before any arrival position
_COPY_BYTES = 8 << 20


def run_stamp(run_time: dt.datetime) -> str:
    """The run-time stamp of output names."""
    return run_time.strftime("%Y%m%d_%H%M%S")


def stamped_path(base: str, run_time: dt.datetime, suffix: str) -> str:
    return f"{base.rstrip('/')}/{run_stamp(run_time)}_{suffix}"


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the parts of each target to one file, which appears under its name when it is complete."""
    for b in batches:
        for target, parts in zip(b["target"].to_pylist(), b["parts"].to_pylist(), strict=True):
            store, path = store_of(target)
            folder, _, name = path.rpartition("/")
            store.create_dir(folder, recursive=True)
            unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished, compression=None) as out:
                for part in parts:
                    source, at = store_of(part)
                    with source.open_input_stream(at, compression=None) as data:
                        shutil.copyfileobj(data, out, _COPY_BYTES)
            store.move(unfinished, path)
        yield b.select(["target"])


def write_customer_csv(df: DataFrame, path: str, columns: Sequence[str],
                       labels: Sequence[str] | None = None, order_by: str | Sequence[str] = "seq",
                       partitions: int | None = None,
                       customers: DataFrame | None = None) -> int:
    """Write ``columns`` of ``df`` as ``<path>/customerId=<id>/<last name of path>.csv``.

    ``df`` needs customerId and the ``order_by`` columns; rows are written in
    that order within each customer.  ``customers`` (a customerId column)
    names the customers that get a header; by default those of ``df``.  Pass
    a cheap source for it when ``df`` is an expensive plan.  A file of an
    earlier run with the same path is replaced.  Returns the number of data
    rows written, counted during the write itself.
    """
    labels, path = list(labels or columns), path.rstrip("/")
    spark = df.sparkSession
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = ["customerId", *[f"{_ORDER}{i}" for i in range(len(order))]]
    body = df.select("customerId", *[F.col(c).cast("long").alias(k) for c, k in zip(order, keys[1:], strict=True)],
                     csv_line([F.col(c) for c in columns]).alias("value"))
    header = ((customers if customers is not None else df).select("customerId").distinct()
              .select("customerId", *[F.lit(_HEADER_FIRST).cast("long").alias(k) for k in keys[1:]],
                      F.lit(csv_header(labels)).alias("value")))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    written, parts = Observation("csv_rows"), f"{path}/_parts-{uuid.uuid4().hex}"
    (body.unionByName(header).repartitionByRange(n, *keys).sortWithinPartitions(*keys, "value")
         .observe(written, F.count_if(F.col(keys[1]) != F.lit(_HEADER_FIRST)).alias("rows"))
         .select("customerId", "value")
         .write.partitionBy("customerId")
         .option("lineSep", "\n").option("compression", "none").option("maxRecordsPerFile", 0)
         .text(parts))
    rows = int(written.get["rows"])
    if rows or not header.isEmpty():
        folder = F.regexp_extract("path", "/(customerId=[^/]*)/[^/]*$", 1)
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(parts)
                 .groupBy(folder.alias("folder")).agg(F.sort_array(F.collect_list("path")).alias("parts")))
        (files.select(F.concat(F.lit(f"{path}/"), "folder", F.lit(f"/{path.rpartition('/')[2]}.csv")).alias("target"), "parts")
              .repartition(n, "target").mapInArrow(_join_parts, "target string").count())
    remove_table(spark, parts)
    return rows
