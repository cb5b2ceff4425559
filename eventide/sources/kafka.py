"""Kafka topics as DataFrames, and DataFrames written back to topics.

Reading keeps ``partition``, ``offset`` and ``timestamp`` beside the value,
since messages without a key carry no order of their own beyond their topic
position. Writing sends unkeyed values. Both need the Spark Kafka connector
package on the classpath; the transforms here accept any DataFrame with the
Kafka record columns, so they also run over records staged in files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a record read from a topic.
RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def read_topic(spark: SparkSession, servers: str, topic: str, *, starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic. With no stored offset a new query starts at the latest offset."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def values_as_text(records: DataFrame) -> DataFrame:
    """``value`` as a string, with the topic position kept for ordering."""
    return records.select(F.col("value").cast("string").alias("value"),
                          F.col("partition").cast("int").alias("partition"),
                          F.col("offset").cast("long").alias("offset"),
                          F.col("timestamp"))


def as_records(df: DataFrame, value: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unkeyed records for a topic: a null ``key`` and ``value`` as text (plus ``keep`` columns)."""
    return df.select(*keep, F.lit(None).cast("string").alias("key"), value.cast("string").alias("value"))


def write_topic(df: DataFrame, value: Column, servers: str, topic: str) -> None:
    """Batch write of unkeyed messages (at-least-once, as Kafka producers are)."""
    (as_records(df, value).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def start_topic_sink(df: DataFrame, value: Column, servers: str, topic: str, checkpoint: str,
                     trigger: dict | None = None):
    """Streaming write of unkeyed messages, checkpointed for restart."""
    writer = (as_records(df, value).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
