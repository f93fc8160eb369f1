"""Structured Streaming replay of a landing folder of JSON-lines files.

Each new file is read once, in modification-time order, and split into numbered lines.
Lines are cleaned, decoded and checked as in the batch jobs, and every line lands with
its outcome, file and line number: kept views for the session job, rejected lines as the
side output. The file source's checkpoint records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.plans.files import enrich_lines, line_outcomes
from sessionflow.schema import LINE_ID, PAYLOAD_COLUMNS
from sessionflow.session import configure
from sessionflow.streaming.topic import run


def qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def read_landing_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (file_path, file_mtime, line_no, line) from the files under ``folder``.

    file_path is relative to ``folder``. Each file is read whole and split on newlines, so
    a line keeps its number; landing files are small, bounded by the producer's rotation.
    """
    configure(spark)
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.load(folder)
    root = qualified(spark, folder) + "/"
    text = F.regexp_replace(F.col("value"), "\n$", "")
    return files.select(
        F.substring(F.col("_metadata.file_path"), len(root) + 1, 1 << 20).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.posexplode(F.split(text, "\n", -1)).alias("_pos", "line"),
    ).select("file_path", "file_mtime", (F.col("_pos") + 1).alias("line_no"), "line")


def land_lines(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Lands every line with its outcome: 'kept', 'rejected' (with reason) or 'blank'."""
    outcomes = line_outcomes(lines)
    stage = F.when(F.col("blank"), "blank").when(F.col("reject_reason").isNotNull(), "rejected").otherwise("kept")
    landed = outcomes.select(*LINE_ID, "file_mtime", "line", "decode_ok", "group_key", *PAYLOAD_COLUMNS, "reject_reason", stage.alias("stage"))
    writer = (
        landed.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("stage")
        .outputMode("append")
    )
    return run(writer, available_now)


def replay_landing_folder(spark: SparkSession, folder: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Replays a landing folder to its end and returns the enriched views of its clean lines.

    Lines land through the stream; sessions are then built over all landed clean lines,
    so none is dropped as late.
    """
    land_lines(read_landing_lines(spark, folder, files_per_trigger), f"{work}/landed", f"{work}/checkpoints/lines")
    kept = spark.read.parquet(f"{work}/landed").where(F.col("stage") == "kept")
    enriched = enrich_lines(kept.select(*LINE_ID, "file_mtime", "group_key", *PAYLOAD_COLUMNS))
    enriched.write.mode("overwrite").parquet(f"{work}/views")
    return spark.read.parquet(f"{work}/views")
