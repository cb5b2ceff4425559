"""Running Structured Streaming queries into durable, replay-safe tables.

``start_changelog`` is the sink for update-mode results (running counts,
windowed counts, replica state): every micro-batch's updated rows are written
to ``<path>/_batch=<id>``, overwriting that folder, so a batch replayed after a
failure replaces its own earlier attempt instead of adding to it. The current
table is the newest row per key (:func:`read_latest`).

Queries keep their progress and state in ``checkpoint``; restarting with the
same checkpoint resumes where the last committed batch ended. ``availableNow``
processes everything present and stops, which is how batch-style runs and tests
drive a stream to completion; live jobs pass a processing-time trigger such as
``{"processingTime": "5 seconds"}``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"

# State store providers for stateful stream queries. The default keeps state
# in executor memory and writes each version to the checkpoint; RocksDB keeps
# it on local disk, suits large state, and with changelog checkpointing writes
# only the changes of each batch.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def rocksdb_state_conf(incremental: bool = True) -> dict[str, str]:
    """Session settings that put stream state in RocksDB (set before a query first starts)."""
    conf = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    if incremental:
        conf["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    return conf


AVAILABLE_NOW = {"availableNow": True}


def await_done(query) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of the same batch."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def start_changelog(df: DataFrame, path: str, checkpoint: str, *, output_mode: str = "update",
                    trigger: dict | None = None, console_rows: int = 0,
                    also: Callable[[DataFrame, int], None] | None = None, name: str | None = None):
    """Start a query whose batches land in ``path`` as a replay-safe change log.

    ``console_rows`` > 0 also prints each batch's first rows, as a console sink
    does. ``also`` receives every batch too (a second sink). With more than one
    sink the batch is cached once and released afterwards.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        several = bool(console_rows) or also is not None
        if several:
            batch = batch.persist()
        try:
            write_batch(batch, batch_id, path)
            if console_rows:
                print(f"-------- batch {batch_id} --------")
                batch.show(console_rows, truncate=False)
            if also is not None:
                also(batch, batch_id)
        finally:
            if several:
                batch.unpersist()

    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """Every row written to a change log, with its ``_batch`` id."""
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a change log (the current table)."""
    log = read_changelog(spark, path)
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values])


def start_append(df: DataFrame, path: str, checkpoint: str, *, fmt: str = "parquet",
                 partition_by: Sequence[str] = (), trigger: dict | None = None, name: str | None = None):
    """Append-mode file sink; its commit log makes each batch visible exactly once."""
    writer = (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(**(trigger or AVAILABLE_NOW)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start(path)
