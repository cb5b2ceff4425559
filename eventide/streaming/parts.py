"""Stream results put together from one part per micro-batch.

Sums, minima and sessions of a whole stream follow from those of its batches.
Each batch writes its own small part, replacing an earlier attempt of the same
batch; the result merges the parts, so it doesn't depend on where batches were cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventide.session import work_dir
from eventide.streaming.runner import AVAILABLE_NOW, await_done, write_batch
from eventide.streaming.watermarked import traced_batch


def start_parts(stream: DataFrame, part: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                trigger: dict | None = None):
    """Write ``part(batch)`` of every micro-batch to ``path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(part(batch), batch_id, path)
        finally:
            batch.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def start_watermarked_parts(stream: DataFrame, part: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, *,
                            event_ms: str, order: str, delay_ms: int, trigger: dict | None = None):
    """As :func:`start_parts`, for batches whose rows carry ``watermark_before``.

    That is the watermark after the previous row of the whole stream (null for the
    first): the largest event time of earlier batches is kept next to the
    checkpoint. Files must arrive in ``order``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows, _, _ = traced_batch(batch, batch_id, f"{checkpoint}/highest", event_ms=event_ms, order=order, delay_ms=delay_ms)
            write_batch(part(rows), batch_id, path)
        finally:
            batch.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def merged_parts(stream: DataFrame, name: str, part: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], **watermark) -> DataFrame:
    """Run ``stream`` to its end and merge the parts.

    With ``event_ms``, ``order`` and ``delay_ms``, rows carry ``watermark_before``.
    """
    root = work_dir(stream.sparkSession, name)
    start = start_watermarked_parts if watermark else start_parts
    await_done(start(stream, part, f"{root}/parts", f"{root}/checkpoint", **watermark))
    return merge(stream.sparkSession.read.parquet(f"{root}/parts"))
