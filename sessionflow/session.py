"""Session settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Times print in UTC, duplicate JSON keys make a record
# undecodable, and adaptive execution re-plans joins and splits skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the settings the jobs depend on to a session and returns it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. A local session
    without one gets a fresh temporary folder, which is then also used for
    ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="sessionflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    file_system, hadoop_path = _file_system(spark, path)
    return bool(file_system.exists(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates ``path`` and its parents where they don't exist yet."""
    file_system, hadoop_path = _file_system(spark, path)
    file_system.mkdirs(hadoop_path)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose writing job has ended."""
    file_system, hadoop_path = _file_system(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in file_system.listStatus(hadoop_path)]
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes ``df`` to a new Parquet folder under the checkpoint root and reads it back.

    This cuts the lineage where a later plan reads its input twice (the session scan reads
    rows and a per-bucket summary of them): both branches then read the written columns
    they need instead of recomputing decoding and earlier scans. The folder is removed when
    the application ends, since DataFrames built on it may be read until then.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    file_system, hadoop_path = _file_system(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
