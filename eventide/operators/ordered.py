"""Running (prefix) aggregates in a total order, without a single-task window.

``Window.partitionBy(key).orderBy(seq)`` puts a whole key into one task, and
an unkeyed window puts the whole table into one task. Both break at scale and
under skew, when one key holds a large share of the rows.

``running`` computes the same values in two levels instead:

1. The order column is cut into contiguous ranges of about
   ``rows_per_range`` rows, at quantiles of its values. Gaps and
   far-off values therefore don't fill a range.
2. Each (key, range) is scanned by a window; these groups are bounded by the
   range size whatever the key skew.
3. Per (key, range) totals form a small table; an exclusive prefix over ranges
   gives each group the total of everything before it.
4. The prefix is joined back and combined with the in-range value.

The totals table has one row per (key, range) and is joined on the columns that
the window already partitioned by, so only the small table is shuffled again;
adaptive execution broadcasts it where its measured size allows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

# About a million rows per range keeps one range well inside a task's memory.
ROWS_PER_RANGE = 1 << 20
# Rows that one task should get where it keeps them, or their sums, in memory.
ROWS_PER_TASK = 1 << 18
# Quantiles that ranges are cut at: one less than a power of two, for binary search.
QUANTILES = 1023

_RANGE = "__range"
# Name of the range column: add it once with :func:`with_range_id` before a
# chain of scans over the same order, so each scan reuses it instead of
# recomputing the range bounds over everything the earlier scans did.
RANGE_COLUMN = _RANGE


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``kind`` of ``expr`` over earlier rows.

    ``kind`` is ``sum``, ``count``, ``max`` or ``min``. With ``inclusive``
    the current row counts; otherwise only strictly earlier rows do, and the
    result is null for the first row of a key. With ``backward`` the rows after
    the current one take the place of those before it.
    """

    kind: str
    expr: Column
    inclusive: bool = True
    backward: bool = False


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Partition ``df`` by ``keys`` into so many tasks that each gets a bounded share of about ``rows`` rows.

    Windows and groups by these and any other columns then need no shuffle of their
    own, whose fixed number of partitions would grow with the input.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // ROWS_PER_TASK)), *keys)


def _local_fn(kind: str, col: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](col)


def _merge_fn(kind: str, col: Column) -> Column:
    # Totals of earlier ranges merge as sums for sum and count.
    return {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[kind](col)


def _combine(kind: str, before: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        return (F.when(before.isNull(), local)
                .when(local.isNull(), before)
                .otherwise(before + local))
    if kind == "max":
        return F.greatest(before, local)
    return F.least(before, local)


def _list(values: Sequence[int | float], suffix: str) -> Column:
    """A constant list, parsed at once: much faster than one call per element."""
    return F.expr(f"array({', '.join(f'{v}{suffix}' for v in values)})")


def with_range_id(df: DataFrame, order_col: str, rows_per_range: int = ROWS_PER_RANGE,
                  name: str = _RANGE) -> DataFrame:
    """Add ``name`` = index of the contiguous range of ``order_col`` a row falls in.

    ``order_col`` is an integer column. Rows are counted first and, if one range
    can't hold them, the column's quantiles are read, a fixed number of values.
    Between two quantiles, ranges have equal widths.
    """
    o = F.col(order_col)
    slices = QUANTILES + 1
    rows = df.select(o).count()
    ranges = -(-rows // rows_per_range)
    if ranges <= 1:
        return df.withColumn(name, F.lit(0).cast("long"))
    stats = df.agg(F.min(o).alias("lo"), F.max(o).alias("hi"), F.percentile_approx(
        o, _list([i / slices for i in range(1, slices)], "D"), 10 * slices).alias("cuts")).first()
    edges = _list([stats["lo"], *sorted(stats["cuts"]), stats["hi"] + 1], "L")
    steps = F.lit([slices >> i for i in range(1, slices.bit_length())])
    # The last edge at or below the value, found by halving steps.
    below = F.aggregate(steps, F.lit(0), lambda i, step: F.when(F.get(edges, i + step) <= o, i + step).otherwise(i))
    placed = df.withColumn("__slice", below)
    lower, upper = F.get(edges, F.col("__slice")), F.get(edges, F.col("__slice") + 1)
    share = F.col("__slice") + (o - lower).cast("double") / (upper - lower)
    ranged = placed.withColumn(name, F.floor(share * ranges / slices).cast("long")).drop("__slice")
    return ranged.withMetadata(name, {"rows": rows})


def with_balanced_range_id(df: DataFrame, order: Sequence[str], num_ranges: int,
                           name: str = _RANGE) -> DataFrame:
    """Add ``name`` = index of a range of the full (possibly composite) order.

    Ranges come from range partitioning, whose bounds are sampled over all
    order columns, so many rows sharing a first-column value still spread over
    several ranges. The sample's seed depends on the plan instance, so two
    evaluations could cut different ranges; the result is therefore written
    once with a reliable checkpoint (to the shared checkpoint folder) and both
    scan levels read that copy. Costs one extra shuffle and one write compared
    with :func:`with_range_id`.
    """
    checkpoint_root(df.sparkSession)
    parted = df.repartitionByRange(num_ranges, *[F.col(c) for c in order])
    return parted.withColumn(name, F.spark_partition_id().cast("long")).checkpoint(eager=True)


def running(df: DataFrame, *, by: Sequence[str] = (), order: Sequence[str],
            scans: Mapping[str, Scan], descending: bool = False,
            rows_per_range: int = ROWS_PER_RANGE, balanced: bool = False,
            num_ranges: int | None = None) -> DataFrame:
    """Add one column per entry of ``scans``: its running aggregate per ``by``.

    ``order`` must be unique within ``by``. By default its first column decides
    ranges by value; with ``balanced`` the ranges are sampled over the whole
    order, for orders whose first column has heavily repeated values.
    ``descending`` scans from the last row backwards, which gives suffix
    aggregates such as "next position where ...".

    When ``df`` already has :data:`RANGE_COLUMN` it is reused and kept.
    """
    by = list(by)
    order = list(order)
    keep_range = _RANGE in df.columns
    if keep_range:
        ranged = df
    elif balanced:
        n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = with_balanced_range_id(df, order, n)
    else:
        ranged = with_range_id(df, order[0], rows_per_range)

    def earlier(spec: Scan, partition: Sequence[str], columns: Sequence[str], inclusive: bool):
        """The rows that ``spec`` has passed, in its own direction."""
        back = spec.backward != descending
        sort = [F.col(c).desc() if back else F.col(c) for c in columns]
        return Window.partitionBy(*partition).orderBy(*sort).rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1)

    value_cols = {f"__v_{name}": spec.expr for name, spec in scans.items()}
    ranged = ranged.select("*", *[expr.alias(col) for col, expr in value_cols.items()])

    # Several ranges go to as many tasks as their rows call for. A chain of scans over the same keys is dealt once.
    known = ranged.schema[_RANGE].metadata
    local = ranged
    if "rows" in known and known.get("by") != by:
        local = dealt(ranged.withMetadata(_RANGE, {**known, "by": by}), known["rows"], *by, _RANGE)
    for name, spec in scans.items():
        frame = earlier(spec, [*by, _RANGE], order, spec.inclusive)
        local = local.withColumn(f"__l_{name}", _local_fn(spec.kind, F.col(f"__v_{name}")).over(frame))

    totals = ranged.groupBy(*by, _RANGE).agg(
        *[_local_fn(spec.kind, F.col(f"__v_{name}")).alias(f"__t_{name}")
          for name, spec in scans.items()])
    prefix = totals.select(
        *[F.col(k).alias(f"__k_{k}") for k in by], F.col(_RANGE).alias("__k_range"),
        *[_merge_fn(spec.kind, F.col(f"__t_{name}")).over(earlier(spec, by, [_RANGE], False)).alias(f"__p_{name}")
          for name, spec in scans.items()])

    cond = [F.col(_RANGE) == F.col("__k_range")]
    cond += [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in by]
    joined = local.join(prefix, on=cond, how="left")

    out = joined
    for name, spec in scans.items():
        out = out.withColumn(name, _combine(spec.kind, F.col(f"__p_{name}"), F.col(f"__l_{name}")))
    drop = ([] if keep_range else [_RANGE]) + ["__k_range", *[f"__k_{k}" for k in by]]
    drop += [c for name in scans for c in (f"__v_{name}", f"__l_{name}", f"__p_{name}")]
    return out.drop(*drop)


def row_position(df: DataFrame, *, by: Sequence[str] = (), order: Sequence[str],
                 name: str = "pos", rows_per_range: int = ROWS_PER_RANGE,
                 balanced: bool = False) -> DataFrame:
    """1-based position of each row within ``by`` in ``order`` (a skew-safe row_number)."""
    return running(df, by=by, order=order, scans={name: Scan("count", F.lit(1))},
                   rows_per_range=rows_per_range, balanced=balanced)
