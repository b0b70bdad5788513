"""Binary files made of frames, written by Spark's own text writer.

The writer puts each row's bytes and then a fixed separator into the part file of its task, on any
file system Spark reaches, and only committed tasks leave files.  Formats therefore count the
separator as part of a frame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.session import work_path


def file_name(part: str, suffix: str) -> str:
    """The name of a file that the writer called part-<number>-...; names sort as their numbers do."""
    return f"part-{int(part.split('-')[1]):010d}{suffix}"


def write_frames(frames: DataFrame, name: str, separator: str, suffix: str) -> str:
    """Write the binary column ``frame``, a file for each partition, and return the new folder.

    Files are named by ``file_name``, in the order of the partitions.
    """
    spark = frames.sparkSession
    folder = work_path(spark, name, uuid.uuid4().hex)
    (frames.select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", separator).option("compression", "none").text(folder))
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_of(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(path_of(folder)):
        part = status.getPath().getName()
        if part.startswith("part-"):
            name = file_name(part, suffix)
            if not fs.rename(status.getPath(), path_of(folder, name)):
                raise OSError(f"cannot rename {part} in {folder} to {name}")
    return folder


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """(path, content) of every file that ``write_frames`` left in ``folder``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", f"part-*{suffix}").load(folder)
            .select("path", "content"))
