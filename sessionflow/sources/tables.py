"""Readers for the landed tables. Each takes the folder that holds the Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spreads an input that arrives in fewer partitions than the cluster has cores.

    Large inputs are read in many splits and pass through unchanged; a small table stored
    as one row group would otherwise decode in a single task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster context leave the input as read.
        return df
    return df.repartition(cores) if splits < cores else df


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records: kafka_partition, kafka_offset, record_key, value, arrival_ts."""
    return read_table(spark, tables_dir, "page_view_records")


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed JSON-lines files: file_path, file_mtime, line_no, line."""
    return read_table(spark, tables_dir, "page_view_lines")


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed older page views with their landed_date."""
    return read_table(spark, tables_dir, "page_view_archive")


def read_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets committed by consumer groups of the topic."""
    return read_table(spark, tables_dir, "offset_commits")
