"""Joins, grouped sums and top-k reports over fact and dimension tables.

Aggregations are pushed below joins by hand where the join key is the grouping
key and the dimension key is unique: the fact side is reduced map-side to one
row per key before anything crosses the network, so a hot key costs one
partial row per task instead of a skewed join partition.

No join is hinted to broadcast. With adaptive execution on, Spark measures the
materialised size of each side at run time and switches to a broadcast hash
join only when the measured side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
larger sides stay sort-merge joins, and skewed partitions are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most keys whose rows a join deals over several tasks.
MOST_COMMON_KEYS = 10_000


def inner_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Inner equi-join; rows with a null or unmatched key drop out."""
    return fact.join(dim, fact[fact_key] == dim[dim_key], "inner")


def dealt_common_keys(left: DataFrame, right: DataFrame, key: str,
                      rows_per_part: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``left_part`` and ``right_part``, to be joined on ``key`` and these two.

    The rows of a common key are dealt into parts of about ``rows_per_part`` on
    each side, and repeated for every part of the other side. Each pair of rows
    then meets exactly once, and each pair of parts can go to a task of its own.
    A row's part follows from its values, so a repeated task deals rows as before
    and rows that are equal in all columns stay together. Rows with a null key are left out. If there are so many rows that over
    MOST_COMMON_KEYS keys could be common, parts become larger.
    """
    left, right = left.filter(F.col(key).isNotNull()), right.filter(F.col(key).isNotNull())
    counts = left.select(key, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(key, F.lit(0).alias("l"), F.lit(1).alias("r"))).groupBy(key).agg(
        F.sum("l").alias("l"), F.sum("r").alias("r"))
    size = max(rows_per_part, (left.count() + right.count()) // MOST_COMMON_KEYS)
    # At most MOST_COMMON_KEYS keys have more rows than this, so the table is small enough for every task.
    common = F.broadcast(counts.filter(F.col("l") + F.col("r") > size).select(
        F.col(key).alias("__common"), F.ceil(F.col("l") / size).alias("__l"), F.ceil(F.col("r") / size).alias("__r")))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        parts = {name: F.greatest(F.coalesce(F.col(f"__{name[0]}"), F.lit(1)), F.lit(1)) for name in (own, other)}
        joined = side.join(common, side[key] == F.col("__common"), "left")
        mine = F.pmod(F.xxhash64(*(side[c] for c in side.columns)), parts[own]).cast("int").alias(own)
        return joined.select(*(side[c] for c in side.columns), mine, F.explode(
            F.sequence(F.lit(0), (parts[other] - 1).cast("int"))).alias(other))

    return dealt(left, "left_part", "right_part"), dealt(right, "right_part", "left_part")


def keyed_totals(fact: DataFrame, key: str, value: str) -> DataFrame:
    """Per non-null ``key``: ``total`` (sum of non-null ``value``, null if none)
    and ``line_count`` (rows), reduced before any join."""
    return (fact.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum(F.col(value).cast("long")).alias("total"),
                 F.count(F.lit(1)).alias("line_count")))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; runs as a per-partition top-k then a merge."""
    return df.orderBy(*order).limit(k)


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per distinct token, with map-side partial counts."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))
