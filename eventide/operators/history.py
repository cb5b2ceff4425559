"""Tables over time: the versions a change log gave each row, and the one in force at a given time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Scan, running, with_balanced_range_id


def _ranges(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_versions(changes: DataFrame, *, key: str, position: Sequence[str], values: Sequence[str], time: str,
                 op: str = "op") -> DataFrame:
    """Every version of every row, with the span of time that it held.

    Changes apply in ``position`` order. INSERT, and UPDATE of a present row, open a
    version unless the values stay the same; the next version or a DELETE closes
    it. UPDATE and DELETE of an absent row and other operations do nothing. Since
    clocks step back, a change's time is the largest ``time`` of its key so far.

    Returns ``key``, ``version`` (from 1), ``values``, ``valid_from`` and ``valid_to``
    (null while open).
    """
    at = F.struct(*position)
    log = with_balanced_range_id(changes.select(key, *position, *values, time, op), position, _ranges(changes))
    # A present row's values are those of its last INSERT or UPDATE: every
    # UPDATE since it was inserted applied.
    seen = running(log, by=[key], order=position, scans={
        "__presence": Scan("max", F.when(F.col(op).isin("INSERT", "DELETE"), F.struct(at.alias("at"), op)), inclusive=False),
        "__held": Scan("max", F.when(F.col(op).isin("INSERT", "UPDATE"), F.struct(at.alias("at"), *values)), inclusive=False),
        "__time": Scan("max", F.col(time)),
    })
    present = F.coalesce(F.col("__presence")[op] == "INSERT", F.lit(False))
    same = reduce(Column.__and__, [F.col(v).eqNullSafe(F.col("__held")[v]) for v in values], present)
    opens = (F.col(op) == "INSERT") | ((F.col(op) == "UPDATE") & present)
    edges = seen.select("*", (opens & ~same).alias("__opens"), ((F.col(op) == "DELETE") & present).alias("__closes"))
    spans = running(edges.filter("__opens OR __closes").drop("__presence", "__held"), by=[key], order=position, scans={
        "version": Scan("count", F.when(F.col("__opens"), 1)),
        "__next": Scan("min", F.struct(at.alias("at"), "__time"), inclusive=False, backward=True),
    })
    return spans.filter("__opens").select(key, F.col("version").cast("int"), *values, F.col("__time").alias("valid_from"),
                                          F.col("__next.__time").alias("valid_to"))


def in_force(moments: DataFrame, versions: DataFrame, *, key: str, at: str, row_id: str,
             values: Sequence[str]) -> DataFrame:
    """Each row of ``moments`` with the ``values`` of its key's version in force at time ``at``.

    A version is in force from ``valid_from`` up to, but not at, ``valid_to``; null
    means no end. ``row_id`` is unique. Where no version is in force, ``values`` are
    null. Both sides are put in one order of time and the last version is carried
    forward, so neither a busy key nor one with many versions fills a task.
    """
    lasting = versions.filter("valid_to IS NULL OR valid_to > valid_from").select(
        key, F.col("valid_from").alias(at), F.lit(None).cast(moments.schema[row_id].dataType).alias(row_id),
        F.struct("valid_from", "valid_to", *values).alias("__version"))
    line = lasting.unionByName(moments.select(key, at, row_id), allowMissingColumns=True)
    # Versions have no row_id, so they sort before the moments at the same time.
    carried = running(line, by=[key], order=[at, row_id], balanced=True, scans={
        "__last": Scan("max", F.col("__version"))})
    last = F.col("__last")
    held = F.coalesce(last["valid_to"].isNull() | (F.col(at) < last["valid_to"]), F.lit(False))
    return carried.filter(F.col(row_id).isNotNull()).select(
        row_id, key, *[F.when(held, last[v]).alias(v) for v in values])
