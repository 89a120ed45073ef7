"""Session helpers: a sane local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "custlens") -> SparkSession:
    """A local session with UTC time, AQE on and no web UI.

    On a cluster the session comes from the platform; this helper only serves
    tests and command-line runs.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    When the session names none (a local run), a fresh private folder is made
    and registered so that `checkpoint()` and job outputs have a home.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    path = tempfile.mkdtemp(prefix="custlens-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whichever file system holds it (local disk,
    HDFS, object stores), asked through the session's Hadoop configuration."""
    try:
        sc = spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath))
    except Exception:
        if "://" in path and not path.startswith("file:"):
            raise
        return os.path.exists(path.removeprefix("file:"))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on whichever file system holds it."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below a path; none if the path doesn't exist."""
    if not path_exists(spark, path):
        return []
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(hpath)
    return [status.getPath().getName() for status in found if status.isDirectory()]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for outputs a job owns."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and cut its lineage.

    Used where one input feeds several scans (scalar subqueries, repeated
    aggregates), so upstream work runs once and a lost executor recomputes
    from the checkpoint instead of the raw input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    Unlike `materialize`, later scans of a written table are column-pruned and
    split like any Parquet input, so several narrow branches can read it
    cheaply; the write also cuts the lineage.
    """
    import uuid

    path = work_path(df.sparkSession, "stage", f"{name}-{uuid.uuid4().hex}")
    parallel = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallel:
        # Few, large input splits (big row groups) would leave most cores idle on every later scan.
        df = df.repartition(parallel)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_and_read(df: DataFrame, *parts: str) -> DataFrame:
    """Write `df` as a Parquet table under the shared folder and return the written table."""
    import uuid

    path = work_path(df.sparkSession, *parts, uuid.uuid4().hex)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
