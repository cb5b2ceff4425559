"""One order over all partitions of a topic.

Records of a partition are ordered by offset, but a stream may read far ahead in
one partition while another lags. A record's place in the whole topic is the
latest ``timestamp`` of its partition up to it, then its partition and offset.
Records are held until every partition has gone past their time, so what follows
sees the same order however partitions are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from eventide.operators.ordered import Scan, running
from eventide.streaming.batched import carried_state, committed_versions
from eventide.streaming.runner import AVAILABLE_NOW, await_done

# A record's place in the topic.
PLACE = ["at", "partition", "offset"]


def placed(schema: StructType) -> StructType:
    """The columns of released records: those of the topic, and the time ``at`` of their place."""
    return StructType([*schema]).add("at", TimestampType())


def in_topic_order(records: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, *, partitions: int,
                         trigger: dict | None = None):
    """Hand ``step(batch, batch_id)`` the records that no partition can precede any more, with the column ``at``.

    ``partitions`` is how many the topic has; nothing is released before each
    has been heard of. A partition that stays silent holds the others back.
    Without a trigger this waits for the end of the input and then hands over
    what is left, as the batch after the last one. If the stream goes on later,
    its next batch has the same number and takes the place of that one.
    """
    held_path, seen_path = f"{checkpoint}/held", f"{checkpoint}/seen"
    schema = placed(records.schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = carried_state(spark, seen_path, batch_id, "partition int, seen timestamp")
        scanned = running(batch, by=["partition"], order=["offset"], scans={"__at": Scan("max", F.col("timestamp"))})
        known = F.broadcast(before.withColumnRenamed("partition", "__p"))  # one row per partition
        new = scanned.join(known, F.col("partition") == F.col("__p"), "left").withColumn("at", F.greatest("__at", "seen"))
        waiting = new.select(schema.names).unionByName(carried_state(spark, held_path, batch_id, schema)).persist()
        try:
            seen = before.unionByName(waiting.select("partition", F.col("at").alias("seen"))).groupBy("partition").agg(
                F.max("seen").alias("seen"))
            seen.write.mode("overwrite").parquet(f"{seen_path}/v={batch_id}")
            heard, slowest = spark.read.parquet(f"{seen_path}/v={batch_id}").agg(F.count("*"), F.min("seen")).first()
            free = F.col("at") < F.lit(slowest if heard >= partitions else None).cast("timestamp")
            waiting.filter(~F.coalesce(free, F.lit(False))).write.mode("overwrite").parquet(f"{held_path}/v={batch_id}")
            step(waiting.filter(free), batch_id)
        finally:
            waiting.unpersist()

    query = (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
             .trigger(**(trigger or AVAILABLE_NOW)).start())
    if trigger is None:
        await_done(query)
        spark = records.sparkSession
        if versions := committed_versions(spark, held_path):
            step(spark.read.schema(schema).parquet(f"{held_path}/v={versions[-1]}"), versions[-1] + 1)
    return query
