"""Keyed running state re-expressed as window functions over an order column.

A per-record stateful function (a running sum, a count window that fires every
n values, state that expires after a quiet period) is a window frame in batch.
All scans go through :func:`eventide.operators.ordered.running`, so neither a
hot key nor an unkeyed sequence lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import RANGE_COLUMN, ROWS_PER_RANGE, Scan, running, with_range_id


def signed_parity(value: Column) -> Column:
    """``value % 2`` keeping the dividend's sign: -1, 0 or 1, as an INT."""
    return (value % F.lit(2)).cast("int")


def running_sum(df: DataFrame, value: Column, *, by: Sequence[str] = (), order: Sequence[str],
                name: str = "running_sum", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``name`` = 64-bit sum of ``value`` over rows of the same key up to this one."""
    return running(df, by=by, order=order,
                   scans={name: Scan("sum", value.cast("long"))}, rows_per_range=rows_per_range)


def running_count(df: DataFrame, *, by: Sequence[str] = (), order: Sequence[str],
                  name: str = "count", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``name`` = number of rows of the same key up to and including this one."""
    return running(df, by=by, order=order, scans={name: Scan("count", F.lit(1))},
                   rows_per_range=rows_per_range)


def count_window_mean(df: DataFrame, value: str, *, key: str, order: str, size: int = 2,
                      ttl_seconds: float | None = None, time_col: str | None = None,
                      rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per key, every ``size``-th value emits the truncated integer mean of the group.

    Rows are taken in ``order`` per ``key``; a group that never fills emits
    nothing. With ``ttl_seconds``, held values expire: a row whose ``time_col``
    is ``ttl_seconds`` or more after the previous row of its key starts a new
    group, because the held partial group was last written by that previous row.

    Returns ``key``, ``order`` (of the row that completes the group) and ``avg``.
    """
    rows = df.filter(F.col(value).isNotNull())
    if ttl_seconds is None:
        counted = running_count(rows, by=[key], order=[order], name="__n",
                                rows_per_range=rows_per_range)
        groups = counted.withColumn("__g", F.floor((F.col("__n") - 1) / size))
    else:
        if time_col is None:
            raise ValueError("ttl_seconds needs time_col")
        rows = with_range_id(rows, order, rows_per_range)
        first = running(rows, by=[key], order=[order], rows_per_range=rows_per_range, scans={
            "__n": Scan("count", F.lit(1)),
            "__prev_t": Scan("max", F.col(time_col), inclusive=False),
        })
        gap = F.col(time_col).cast("double") - F.col("__prev_t").cast("double")
        starts = first.withColumn(
            "__fresh", F.col("__prev_t").isNull() | (gap >= F.lit(float(ttl_seconds))))
        segmented = running(starts, by=[key], order=[order], rows_per_range=rows_per_range, scans={
            "__seg_n": Scan("max", F.when(F.col("__fresh"), F.col("__n"))),
        })
        groups = segmented.withColumn(
            "__g", F.struct(F.col("__seg_n"), F.floor((F.col("__n") - F.col("__seg_n")) / size)))
    done = (groups.drop(RANGE_COLUMN).groupBy(key, "__g")
            .agg(F.count(F.lit(1)).alias("__c"),
                 F.max(order).alias(order),
                 F.sum(F.col(value).cast("long")).alias("__s"))
            .filter(F.col("__c") == size))
    return done.select(key, order, F.expr(f"__s div {size}").alias("avg"))
