"""Event-time windows, bounded-disorder watermarks and late-row handling.

Two forms of the same job:

* **Replay** (batch): the watermark after each row is the largest event time
  among it and all earlier rows, minus the tolerated delay. A row is late when
  the watermark after the previous row has reached its window end. This is
  exact per row and independent of how the input was cut into micro-batches,
  and it runs as a two-level running maximum (see :mod:`eventide.operators.ordered`).
* **Live** (streaming): ``withWatermark`` plus ``window``. Spark advances its
  watermark once per micro-batch, so a live run may keep a few rows that a
  replay drops; windows are emitted once the watermark passes their end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import ROWS_PER_RANGE, Scan, dealt, running, with_range_id


def window_start_ms(event_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``event_ms``."""
    return event_ms - F.pmod(event_ms, F.lit(size_ms))


def with_watermark_trace(df: DataFrame, event_ms: str, *, order: str, delay_ms: int,
                         by: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``max_event_ms`` (running maximum up to this row), ``watermark_ms``
    (that minus ``delay_ms``) and ``watermark_before`` (the watermark after the
    previous row; null for the first)."""
    scanned = running(df, by=by, order=[order], rows_per_range=rows_per_range, scans={
        "max_event_ms": Scan("max", F.col(event_ms)),
        "__prev_max": Scan("max", F.col(event_ms), inclusive=False),
    })
    return (scanned
            .withColumn("watermark_ms", F.col("max_event_ms") - F.lit(delay_ms))
            .withColumn("watermark_before", F.col("__prev_max") - F.lit(delay_ms))
            .drop("__prev_max"))


def mark_late(df: DataFrame, event_ms: str, *, order: str, delay_ms: int, size_ms: int,
              by: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark_before`` and ``is_late``.

    ``is_late``: the watermark after the previous row is at least the end of
    this row's tumbling window, so a live job would already have emitted and
    closed it.
    """
    return with_lateness(with_watermark_trace(df, event_ms, order=order, delay_ms=delay_ms, by=by,
                                              rows_per_range=rows_per_range), event_ms, size_ms)


def with_lateness(traced: DataFrame, event_ms: str, size_ms: int) -> DataFrame:
    """The columns of :func:`mark_late` for rows that have ``watermark_before``."""
    start = window_start_ms(F.col(event_ms), size_ms)
    return (traced
            .withColumn("window_start", start)
            .withColumn("window_end", start + F.lit(size_ms))
            .withColumn("is_late", F.coalesce(F.col("watermark_before") >= F.col("window_end"),
                                              F.lit(False))))


def in_time(traced: DataFrame, event_ms: str, size_ms: int) -> DataFrame:
    """Rows with ``watermark_before`` that their tumbling window still takes, with its start and end."""
    return with_lateness(traced, event_ms, size_ms).filter(~F.col("is_late"))


def sums_by_window(parts: DataFrame, *, key: str, step_ms: int, sums: Sequence[str]) -> DataFrame:
    """Sum ``parts`` over all their windows: one row per ``key`` and ``window`` with the totals of ``sums``.

    A part counts for the windows from ``first`` to ``last``, which are multiples of
    ``step_ms``. Parts are dealt to tasks by key and stretch of time, and
    repeated for their windows only there, so neither the shuffle nor a task's
    memory grows with the number of windows of a part times the input.
    """
    stretch_ms = 64 * step_ms
    stretches = F.sequence(window_start_ms(F.col("first"), stretch_ms), window_start_ms(F.col("last"), stretch_ms),
                           F.lit(stretch_ms).cast("long"))
    placed = dealt(parts.select(key, "first", "last", *sums, F.explode(stretches).alias("__stretch")),
                   parts.count(), key, "__stretch")
    windows = F.sequence(F.greatest("first", "__stretch"), F.least("last", F.col("__stretch") + (stretch_ms - step_ms)),
                         F.lit(step_ms).cast("long"))
    return placed.select(key, "__stretch", *sums, F.explode(windows).alias("window")).groupBy(
        key, "__stretch", "window").agg(*[F.sum(c).alias(c) for c in sums]).drop("__stretch")


def merged_sessions(spans: DataFrame, *, key: str, gap: int) -> DataFrame:
    """Join spans of activity of a key that lie less than ``gap`` apart.

    ``spans`` has ``key``, ``first`` and ``last`` (integer times), ``rows`` and ``sum``;
    a single value is a span of no length. The result has the same columns and
    may be merged again with others, in any order. A session can last any time,
    and a busy key is scanned in ranges of time.
    """
    sums = [F.sum("rows").alias("rows"), F.sum("sum").alias("sum")]
    distinct = with_range_id(spans.groupBy(key, "first").agg(F.max("last").alias("last"), *sums), "first")
    seen = running(distinct, by=[key], order=["first"], scans={"__seen": Scan("max", F.col("last"), inclusive=False)})
    opens = F.when(F.col("__seen").isNull() | (F.col("first") - F.col("__seen") >= gap), F.col("first"))
    placed = running(seen, by=[key], order=["first"], scans={"__session": Scan("max", opens)})
    return placed.groupBy(key, F.col("__session").alias("first")).agg(F.max("last").alias("last"), *sums)


def live_tumbling(df: DataFrame, event_time: str, *, keys: Sequence[str], size: str,
                  delay: str, aggs: Sequence[Column]) -> DataFrame:
    """Streaming tumbling-window aggregate: watermark, then ``window`` group-by.

    ``event_time`` must be a TIMESTAMP column. Use append output mode to get each
    window once, after the watermark passes its end.
    """
    return (df.withWatermark(event_time, delay)
            .groupBy(*keys, F.window(event_time, size))
            .agg(*aggs))


def millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def timestamp_to_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
