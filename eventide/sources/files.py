"""Text files in and out: line scans, line streams and hour-bucketed archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder name of a time bucket: one folder per hour, such as 2026-03-02--13.
HOUR_BUCKET_FORMAT = "yyyy-MM-dd--HH"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``value`` without its terminator."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of lines from text files arriving in ``folder``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def hour_bucket(ts: Column, fmt: str = HOUR_BUCKET_FORMAT) -> Column:
    """The bucket folder name of a timestamp, in UTC whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def write_bucketed_text(df: DataFrame, text: Column, bucket: Column, path: str) -> None:
    """Batch write: each row's ``text`` as one line into ``path/bucket=<bucket>/``."""
    (df.select(bucket.alias("bucket"), text.alias("value"))
     .write.mode("append").partitionBy("bucket").text(path))


def start_bucketed_text(df: DataFrame, text: Column, bucket: Column, path: str,
                        checkpoint: str, trigger: dict | None = None):
    """Stream write of the same layout. The file sink's commit log makes each
    micro-batch visible once, so a restart from ``checkpoint`` never writes a
    line twice."""
    writer = (df.select(bucket.alias("bucket"), text.alias("value"))
              .writeStream.format("text").partitionBy("bucket")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def read_bucketed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back: ``value`` and its ``bucket`` folder."""
    return spark.read.text(path).select(F.col("bucket").cast("string"), "value")
