"""Per-record running totals on a stream, computed batch by batch on the JVM.

``applyInPandasWithState`` calls Python once per key and micro-batch, which is
slow when a batch touches many keys (every distinct word of a text stream).
Here each micro-batch is a plain DataFrame inside ``foreachBatch``:

1. the running total within the batch comes from the two-level scan
   (:func:`eventide.operators.ordered.running`);
2. the totals of the batch's keys are looked up in a :class:`KeyedState`;
3. the new totals of these keys, and of no others, are written to it.

A batch replayed after a failure reads what was written *before* its own id
and overwrites its own outputs, so it changes nothing; Spark's checkpoint
decides which batch ids are still to run, so a restart resumes exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.operators.ordered import RANGE_COLUMN, ROWS_PER_TASK, Scan, running, with_range_id


_VERSION = "__version"


def _file_system(spark: SparkSession, path: str):
    """A path and the file system that it lies in."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions under ``path``: folders ``v=<id>`` with a success
    marker (or any such folder when the cluster writes no markers)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    markers = conf.getBoolean("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v=")):
            continue
        if markers and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        out.append(int(name[2:]))
    return sorted(out)


def carried_state(spark: SparkSession, state: str, batch_id: int, schema) -> DataFrame:
    """The state after the newest committed batch before ``batch_id`` (empty if none)."""
    earlier = [v for v in committed_versions(spark, state) if v < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{state}/v={earlier[-1]}")


class KeyedState:
    """One row per key, carried between the batches of a stream.

    A batch writes the rows of the keys it touched to ``<path>/v=<batch id>``.
    Once ``merge_after`` such changes have piled up, the newest row of every key
    goes to ``<path>/base/v=<batch id>``, which stands for all changes up to that
    batch. Folders that it replaces are removed if this object wrote them; those
    of an earlier run stay, unread.
    """

    def __init__(self, path: str, key: str, schema: StructType | str, merge_after: int = 16):
        self.path, self.key, self.schema, self.merge_after = path, key, schema, merge_after
        self._made: set[str] = set()

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The row of each key's latest batch."""
        row = F.struct(*[F.col(c) for c in rows.columns if c != _VERSION])
        return rows.groupBy(self.key).agg(F.max_by(row, _VERSION).alias("__row")).select("__row.*")

    def _parts(self, spark: SparkSession, batch_id: int) -> tuple[int | None, list[int]]:
        """The newest base before a batch, and the changes between the two."""
        bases = [v for v in committed_versions(spark, f"{self.path}/base") if v < batch_id]
        base = bases[-1] if bases else None
        return base, [v for v in committed_versions(spark, self.path) if (base is None or v > base) and v < batch_id]

    def _read(self, spark: SparkSession, base: int | None, changes: list[int]) -> DataFrame:
        tables = [] if base is None else [(base, f"{self.path}/base/v={base}")]
        tables += [(v, f"{self.path}/v={v}") for v in changes]
        if not tables:
            return spark.createDataFrame([], self.schema).withColumn(_VERSION, F.lit(0).cast("long"))
        return functools.reduce(DataFrame.unionByName, (
            spark.read.parquet(folder).withColumn(_VERSION, F.lit(version).cast("long")) for version, folder in tables))

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows that earlier batches left for the keys of this one."""
        spark = batch.sparkSession
        base, changes = self._parts(spark, batch_id)
        if len(changes) >= self.merge_after:
            self._write(self._newest(self._read(spark, base, changes)), f"{self.path}/base/v={changes[-1]}")
            old = [f"{self.path}/v={v}" for v in changes] + ([] if base is None else [f"{self.path}/base/v={base}"])
            self._remove(spark, old)
            base, changes = changes[-1], []
        rows = self._read(spark, base, changes)
        keys = batch.select(F.col(self.key).alias("__touched")).distinct()
        return self._newest(rows.join(keys, rows[self.key].eqNullSafe(keys["__touched"]), "left_semi"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Keep the new rows of a batch's keys."""
        self._write(rows, f"{self.path}/v={batch_id}")

    def _write(self, rows: DataFrame, folder: str) -> None:
        path, fs = _file_system(rows.sparkSession, folder)
        is_new = not fs.exists(path)
        rows.write.mode("overwrite").parquet(folder)
        if is_new:
            self._made.add(folder)

    def _remove(self, spark: SparkSession, folders: list[str]) -> None:
        for folder in self._made.intersection(folders):
            path, fs = _file_system(spark, folder)
            fs.delete(path, True)
            self._made.remove(folder)


def running_with_carry(batch: DataFrame, carried: DataFrame, *, key: str, order: Sequence[str],
                       value: str | None, out: str, balanced: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(rows with out, new totals)`` for one batch, continuing the ``carried`` totals of its keys."""
    inc = F.lit(1).cast("long") if value is None else F.col(value).cast("long")
    local = running(batch, by=[key], order=order, balanced=balanced, scans={"__local": Scan("sum", inc)})
    prev = carried.select(F.col(key).alias("__ck"), F.col("__total").alias("__prev"))
    joined = local.join(prev, local[key].eqNullSafe(prev["__ck"]), "left")
    rows = joined.withColumn(out, F.coalesce(F.col("__prev"), F.lit(0)) + F.col("__local")).drop(
        "__ck", "__prev", "__local")
    batch_totals = batch.groupBy(key).agg(F.sum(inc).alias("__total"))
    totals = carried.select(key, "__total").unionByName(batch_totals).groupBy(key).agg(
        F.sum("__total").alias("__total"))
    return rows, totals


def totals_step(stream: DataFrame, *, key: str, order: Sequence[str], value: str | None, out: str, state: str,
                sink: Callable[[DataFrame, int], None], balanced: bool = False) -> Callable[[DataFrame, int], None]:
    """What to do with each batch so that ``sink`` gets every row with its key's running total."""
    totals_so_far = KeyedState(state, key, StructType([stream.schema[key], StructField("__total", LongType())]))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            carried = totals_so_far.before(batch, batch_id)
            rows, totals = running_with_carry(batch, carried, key=key, order=order, value=value, out=out, balanced=balanced)
            sink(rows, batch_id)
            totals_so_far.write(totals, batch_id)
        finally:
            batch.unpersist()

    return step


def start_running_totals(stream: DataFrame, *, checkpoint: str, trigger: dict | None = None, **totals):
    """Start a query emitting every row with its key's running total; see :func:`totals_step`."""
    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(totals_step(stream, **totals))
            .trigger(**(trigger or {"availableNow": True})).start())


def _count_up(rows: pa.Table, before: pa.Table, order: str) -> pa.Table:
    """One row per item of the rows' lists, with the item's occurrences up to it; ``before`` has those of earlier ranges."""
    lists = rows["items"].combine_chunks()
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    pos = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    items = lists.flatten()
    coded = items.dictionary_encode()
    code = coded.indices.to_numpy()
    place = rows[order].fill_null(np.iinfo("i8").min).to_numpy()[row]
    by_item = np.lexsort((pos, place, code))
    at, first = np.arange(len(row)), np.ones(len(row), bool)
    first[1:] = np.diff(code[by_item]) != 0
    count = np.empty(len(row), "i8")
    count[by_item] = at - np.maximum.accumulate(np.where(first, at, 0)) + 1
    earlier = before["before"].take(pc.index_in(coded.dictionary, before["item"])).fill_null(0).to_numpy()
    return pa.table({order: rows[order].take(pa.array(row)), "pos": pa.array(pos, pa.int32()), "item": items,
                     "count": count + earlier[code]})


def item_counts_step(key: str, order: str, state: str, sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """What to do with each batch so that ``sink`` gets every item of its rows' lists with the item's count so far.

    A batch has the integer column ``order`` and ``items``, a list of strings.
    ``sink`` gets ``order``, the item's ``pos`` in its list, the item as ``key``, and
    ``count``. Whole rows are dealt to ranges of the order. Only the counts per
    range and item are shuffled by item, not every occurrence.
    """
    totals_so_far = KeyedState(state, key, f"`{key}` string, __total long")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(order, "items").persist()
        counts = None
        try:
            rows, items = batch.agg(F.count("*"), F.sum(F.greatest(F.size("items"), F.lit(0)))).first()
            ranged = with_range_id(batch, order, max(1, rows * ROWS_PER_TASK // max(items or 0, 1)))
            ranged = ranged.withColumn(RANGE_COLUMN, F.coalesce(RANGE_COLUMN, F.lit(-1)))  # no place in the order: first
            counts = ranged.select(RANGE_COLUMN, F.explode("items").alias(key)).groupBy(RANGE_COLUMN, key).agg(
                F.count("*").alias("__total")).persist()
            carried = totals_so_far.before(counts, batch_id).select(F.lit(-2).cast("long").alias(RANGE_COLUMN), key, "__total")
            known = counts.unionByName(carried)
            passed = Window.partitionBy(key).orderBy(RANGE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
            before = known.select(F.col(RANGE_COLUMN).alias("range"), F.col(key).alias("item"), F.sum("__total").over(passed).alias("before")).filter(
                "before is not null")
            counted = ranged.groupBy(RANGE_COLUMN).cogroup(before.groupBy("range")).applyInArrow(
                lambda rows, before: _count_up(rows, before, order), f"`{order}` long, pos int, item string, count long")
            sink(counted.withColumnRenamed("item", key), batch_id)
            totals_so_far.write(known.groupBy(key).agg(F.sum("__total").alias("__total")), batch_id)
        finally:
            if counts is not None:
                counts.unpersist()
            batch.unpersist()

    return step


def start_item_counts(stream: DataFrame, *, checkpoint: str, trigger: dict | None = None, **counts):
    """Start a query emitting every item of a stream's lists with its count so far; see :func:`item_counts_step`."""
    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(item_counts_step(**counts))
            .trigger(**(trigger or {"availableNow": True})).start())


def pairs_step(stream: DataFrame, *, key: str, order: str | Sequence[str], first: str, second: str, state: str,
               sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """What to do with each batch so that ``sink`` gets adjacent pairs per key: an
    event flagged ``first`` directly followed, within its key, by one flagged ``second``.

    ``first`` and ``second`` are boolean columns. Each key's last event is
    carried between micro-batches in a :class:`KeyedState`, so a pair that
    spans two batches is found exactly as within one. ``sink(pairs, batch_id)``
    receives struct columns ``first`` and ``second`` of the stream's columns.
    """
    from eventide.operators.patterns import strict_pairs

    cols, order = stream.columns, [order] if isinstance(order, str) else list(order)
    last_events = KeyedState(state, key, stream.schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        carried = last_events.before(batch, batch_id)
        events = batch.withColumn("__carried", F.lit(False)).unionByName(carried.withColumn(
            "__carried", F.lit(True))).persist()
        try:
            pairs = strict_pairs(events, F.col(first), F.col(second), by=[key], order=order, balanced=len(order) > 1)
            fresh = pairs.filter(~F.col("second.__carried"))
            sink(fresh.select(F.col(f"first.{key}").alias(key),
                              F.struct(*[F.col(f"first.{c}") for c in cols]).alias("first"),
                              F.struct(*[F.col(f"second.{c}") for c in cols]).alias("second")), batch_id)
            last = events.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__e"))
            last_events.write(last.select(*[F.col(f"__e.{c}").alias(c) for c in cols]), batch_id)
        finally:
            events.unpersist()
            batch.unpersist()

    return step


def start_keyed_pairs(stream: DataFrame, *, checkpoint: str, trigger: dict | None = None, **pairs):
    """Start a query that finds adjacent pairs per key; see :func:`pairs_step`."""
    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(pairs_step(stream, **pairs))
            .trigger(**(trigger or {"availableNow": True})).start())
