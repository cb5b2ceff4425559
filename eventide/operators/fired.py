"""Windows fired by arrival: a newer window flushes older ones of its key.

Per key, rows in ``order`` add their value to the partial sum of their window
(creating it when absent); then every held window whose start is below the
row's window start is emitted and removed. A late row therefore reopens a
window that was already emitted, and that window is emitted again later. A
window still held at the end is not emitted.

Each row's value ends up in exactly one emission: the one for its window,
fired by the **first later row of the key with a larger window start**
(its "next greater" row). So the output is

    group by (key, window, next_greater(row)) -> sum(value)

over rows whose next greater row exists. It is found over blocks of rows, each
an array on which SQL functions work:

1. Rows are numbered per key and cut into blocks of ``BLOCK``. Most rows are
   fired within their own block. What remains open is one partial sum per block
   and window.
2. ``FAN`` blocks form a larger one, known by the largest window of each. An open
   sum looks there for the first later block that exceeds it. If there is none,
   it is merged with the others of the larger block and looks among blocks of
   the next size.
3. From the block that it found, an open sum goes down, always to the first
   smaller block that exceeds it, until it reaches a row.

Every step is a join on key and block, so no task holds all rows or all open
sums of a key, and the number of steps grows with the logarithm of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import ROWS_PER_RANGE, row_position
from eventide.session import checkpoint_root

# Rows in a smallest block, and blocks in a block of the next size.
BLOCK, FAN = 32, 256


def _first(members: Column, window: Column, after: Column | None = None) -> Column:
    """``at`` of the first member with a larger window, among those ``after`` a place if given."""
    def exceeds(m: Column) -> Column:
        return m["w"] > window if after is None else (m["at"] > after) & (m["w"] > window)

    return F.get(F.filter(members, exceeds), F.lit(0))["at"]


def _merged(sums: DataFrame, *by: str) -> DataFrame:
    return sums.groupBy("key", *by, "w").agg(F.sum("v").alias("v"), F.max("last").alias("last"))


def _blocks(members: DataFrame, size: int) -> DataFrame:
    """Arrays of ``size`` consecutive blocks each, with their largest windows."""
    return members.groupBy("key", F.floor(F.col("block") / size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("block").alias("at"), "w"))).alias("members"))


def arrival_fired_parts(df: DataFrame, *, key: str, order: str, window_start: str, value: str,
                        rows_per_range: int = ROWS_PER_RANGE, block: int = BLOCK, fan: int = FAN) -> DataFrame:
    """All partial sums: ``(key, window_start, sum, fired_by, last)``, with null ``fired_by`` for windows still held.

    ``last`` is the largest ``order`` value of the sum's own rows. A held sum can
    stand for its rows in front of later ones, with ``last`` as its place.
    """
    base = df.select(F.col(key).cast("long").alias("key"), F.col(order).cast("long").alias("o"),
                     F.col(value).cast("long").alias("v"), F.col(window_start).cast("long").alias("w"))
    placed = row_position(base, by=["key"], order=["o", "v", "w"], name="at", rows_per_range=rows_per_range)
    rows = placed.groupBy("key", F.floor((F.col("at") - 1) / block).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "w", "v", "o"))).alias("members"))
    checkpoint_root(df.sparkSession)
    rows = rows.checkpoint()  # every step below reads them

    def own_block(row: Column, i: Column) -> Column:
        later = F.filter(F.col("members"), lambda m, j: (j > i) & (m["w"] > row["w"]))
        return F.struct(row["w"].alias("w"), row["v"].alias("v"), row["o"].alias("last"), F.get(later, F.lit(0))["o"].alias("fire"))

    looked = rows.select("key", "block", F.inline(F.transform("members", own_block)))
    fired = looked.filter("fire IS NOT NULL").select("key", "w", "v", "last", "fire")
    held = _merged(looked.filter("fire IS NULL"), "block")

    levels, found = [], []
    level = _blocks(rows.select("key", "block", F.array_max("members.w").alias("w")), fan)
    count = rows.agg(F.max("block")).first()[0]
    count = 0 if count is None else count + 1
    while count > 1:
        up = held.withColumn("above", F.floor(F.col("block") / fan)).join(
            level.select("key", F.col("block").alias("above"), "members"), ["key", "above"])
        up = up.withColumn("target", _first(F.col("members"), F.col("w"), F.col("block")))
        levels.append(level)
        found.append(up.filter("target IS NOT NULL").select("key", F.col("target").alias("block"), "w", "v", "last"))
        held = _merged(up.filter("target IS NULL").withColumn("block", F.col("above")), "block")
        level = _blocks(level.select("key", "block", F.array_max("members.w").alias("w")), fan)
        count = -(-count // fan)

    down = None
    for depth in reversed(range(len(levels))):
        down = found[depth] if down is None else down.unionByName(found[depth])
        members = levels[depth - 1] if depth else rows.select("key", "block", F.transform(
            "members", lambda m: F.struct(m["o"].alias("at"), m["w"].alias("w"))).alias("members"))
        down = down.join(members, ["key", "block"]).select(
            "key", _first(F.col("members"), F.col("w")).alias("block"), "w", "v", "last")
    if down is not None:
        fired = fired.unionByName(down.withColumnRenamed("block", "fire"))
    parts = _merged(fired, "fire").unionByName(_merged(held).withColumn("fire", F.lit(None).cast("long")))
    return parts.select(F.col("key").alias(key), F.col("w").alias(window_start), F.col("v").alias("sum"),
                        F.col("fire").alias("fired_by"), "last")


def arrival_fired_sums(df: DataFrame, **columns) -> DataFrame:
    """Emissions ``(key, window_start, sum, fired_by)`` of windows fired by arrival.

    ``window_start`` and ``order`` are BIGINT columns, ``value`` is summed as
    BIGINT, ``key`` must be non-null. ``fired_by`` is the ``order`` value of
    the row that caused the emission. See :func:`arrival_fired_parts`.
    """
    return arrival_fired_parts(df, **columns).filter("fired_by IS NOT NULL").drop("last")
