"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: UTC timestamps, and adaptive execution
# that coalesces small shuffle partitions and splits skewed join partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fleetrecon",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings of JOB_CONF to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system.
    Only a local-mode session without that setting gets a fresh temporary
    folder, so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="fleetrecon-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for job-written tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "fleetrecon", *parts])


def write_table(df: DataFrame, name: str) -> str:
    """Write ``df`` once as a new parquet table in the shared folder; return its path."""
    path = work_path(df.sparkSession, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a parquet table in the shared folder and read it back.

    The plan runs once (``checkpoint()`` would run it again to write its
    files), the returned DataFrame's lineage starts at the table, and a lost
    executor re-reads the table instead of recomputing the plan.
    """
    return df.sparkSession.read.parquet(write_table(df, name))


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table this run wrote with ``materialize`` (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
