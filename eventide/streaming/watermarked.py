"""Results that a stream gives out as its watermark passes them, whatever the micro-batches.

The watermark after a row is the largest event time so far, minus a delay. What
it hasn't passed yet is carried from batch to batch in tables next to the
results: partial windows, or events whose neighbours may still arrive. Each
batch writes a version of its own, replacing an earlier attempt of the same
batch, so a restart repeats nothing. Files must arrive in ``order``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from eventide.operators.ordered import with_range_id
from eventide.operators.patterns import strict_pairs
from eventide.operators.windows import with_watermark_trace
from eventide.streaming.batched import carried_state
from eventide.streaming.runner import AVAILABLE_NOW, write_batch


def traced_batch(batch: DataFrame, batch_id: int, state: str, *, event_ms: str, order: str,
                 delay_ms: int) -> tuple[DataFrame, int | None, int | None]:
    """The batch with ``watermark_before`` of each row, and the watermarks before and after the batch.

    A watermark is null before the first row. The largest event time so far is
    kept in ``state``. Rows also tell the range of ``order`` that they were scanned
    in; groups within a range need no further shuffle.
    """
    spark = batch.sparkSession
    before = carried_state(spark, state, batch_id, "highest long").agg(F.max("highest")).first()[0]
    highest = max((x for x in (before, batch.agg(F.max(event_ms)).first()[0]) if x is not None), default=None)
    spark.range(0, 1, 1, 1).select(F.lit(highest).cast("long").alias("highest")).write.mode("overwrite").parquet(f"{state}/v={batch_id}")
    carried = F.lit(None if before is None else before - delay_ms).cast("long")
    traced = with_watermark_trace(with_range_id(batch, order), event_ms, order=order, delay_ms=delay_ms)
    after = None if highest is None else highest - delay_ms
    return (traced.withColumn("watermark_before", F.greatest("watermark_before", carried)),
            None if before is None else before - delay_ms, after)


def start_windows(stream: DataFrame, part: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                  path: str, checkpoint: str, *, closes: Column, event_ms: str, order: str, delay_ms: int,
                  trigger: dict | None = None):
    """Write every window once, in the batch whose watermark reaches its end ``closes``.

    ``part`` makes partial windows of rows that carry ``watermark_before`` and
    leaves out late ones. ``merge`` makes one row of all partial windows with
    equal keys, with the same columns. Read the results with :func:`read_windows`.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows, _, after = traced_batch(batch, batch_id, f"{checkpoint}/highest", event_ms=event_ms, order=order, delay_ms=delay_ms)
            new = part(rows)
            earlier = carried_state(batch.sparkSession, path, batch_id, StructType([*new.schema]).add("closed", BooleanType()))
            merged = merge(new.unionByName(earlier.filter("not closed").drop("closed")))
            merged.withColumn("closed", F.coalesce(closes <= F.lit(after).cast("long"), F.lit(False))).write.mode(
                "overwrite").parquet(f"{path}/v={batch_id}")
        finally:
            batch.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def read_windows(spark: SparkSession, path: str, ended: bool = False) -> DataFrame:
    """All windows written so far; with ``ended``, also those that the end of the input leaves open."""
    windows = spark.read.parquet(path)
    wanted = F.col("closed")
    if ended:
        wanted = wanted | (F.col("v") == windows.agg(F.max("v")).first()[0])
    return windows.filter(wanted).drop("v", "closed")


def start_released_pairs(stream: DataFrame, path: str, checkpoint: str, *, first: Column, second: Column, event_ms: str,
                         order: str, delay_ms: int, trigger: dict | None = None):
    """Adjacent events in order of ``(event_ms, order)`` that match ``first`` and ``second``, written as the watermark passes them.

    An event at or behind the watermark before it is late and dropped. No kept
    event can come between two that the watermark has passed, so each pair is
    written once, in the batch whose watermark reaches its second event. Held
    events are matched as a table, in ranges of time, so no task holds them all.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows, before, after = traced_batch(batch, batch_id, f"{checkpoint}/highest", event_ms=event_ms, order=order, delay_ms=delay_ms)
            kept = rows.filter(F.col("watermark_before").isNull() | (F.col(event_ms) > F.col("watermark_before")))
            held = carried_state(batch.sparkSession, f"{checkpoint}/held", batch_id, batch.schema)
            events = kept.select(batch.columns).unionByName(held).persist()
            place, reached = F.struct(event_ms, order), F.col(event_ms) <= F.lit(after).cast("long")
            # The last event that was passed stays, as the next one's neighbour.
            last = events.filter(reached).agg(F.max(place)).first()[0]
            pairs = strict_pairs(events, first, second, order=[event_ms, order], balanced=True)
            time = F.col(f"second.{event_ms}")
            passed = (time <= F.lit(after).cast("long")) & (F.lit(before is None) | (time > F.lit(before).cast("long")))
            write_batch(pairs.filter(passed), batch_id, path)
            rest = events if last is None else events.filter(place >= F.struct(*(F.lit(x).cast("long") for x in last)))
            rest.write.mode("overwrite").parquet(f"{checkpoint}/held/v={batch_id}")
            events.unpersist()
        finally:
            batch.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def held_pairs(stream: DataFrame, checkpoint: str, *, first: Column, second: Column, event_ms: str, order: str) -> DataFrame:
    """Pairs of the events that are still held: what the end of the input releases."""
    held = carried_state(stream.sparkSession, f"{checkpoint}/held", 1 << 62, stream.schema)
    return strict_pairs(held, first, second, order=[event_ms, order], balanced=True)
