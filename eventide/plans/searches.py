"""Jobs over ``searches``: a user looked for an item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.patterns import strict_pairs
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.batched import start_keyed_pairs
from eventide.streaming.runner import await_done, write_batch

TABLE = "searches"
# The item searched for twice in a row; the default target is the word for gloves.
DEFAULT_ITEM = "手套"


def repeated_searches(searches: DataFrame, item: str = DEFAULT_ITEM) -> DataFrame:
    """Two consecutive searches of one user, both exactly for ``item``; matches overlap."""
    hit = F.col("item") == F.lit(item)
    pairs = strict_pairs(searches.select("seq", "user_name", "item", "n"), hit, hit,
                         by=["user_name"], order=["seq"])
    return pairs.select("user_name", F.col("first.seq").alias("first_seq"),
                        F.col("second.seq").alias("second_seq"), F.col("second.n").alias("n"))


def keyed_search_repeat_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who searched for the target item twice in a row, in one batch."""
    return repeated_searches(read_table(spark, base_dir, TABLE))


def start_search_repeats(searches: DataFrame, path: str, checkpoint: str, item: str = DEFAULT_ITEM,
                         trigger: dict | None = None):
    """Stream form: repeated searches found as they arrive, also across micro-batches."""
    flagged = searches.select("seq", "user_name", "item", "n").withColumn(
        "__hit", F.col("item") == F.lit(item))

    def sink(pairs: DataFrame, batch_id: int) -> None:
        write_batch(pairs.select("user_name", F.col("first.seq").alias("first_seq"),
                                 F.col("second.seq").alias("second_seq"), F.col("second.n").alias("n")),
                    batch_id, path)

    return start_keyed_pairs(flagged, key="user_name", order="seq", first="__hit", second="__hit",
                             state=f"{checkpoint}/last", checkpoint=checkpoint, sink=sink, trigger=trigger)


def keyed_search_repeat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who searched for the target item twice in a row, over the search stream."""
    root = work_dir(spark, "search_repeats")
    await_done(start_search_repeats(stream_table(spark, base_dir, TABLE), f"{root}/pairs", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/pairs").select("user_name", "first_seq", "second_seq", "n")


KEYED_SEARCH_REPEAT_SQL = """
WITH o AS (
  SELECT *, LEAD(seq) OVER (PARTITION BY user_name ORDER BY seq) AS n_seq FROM searches
)
SELECT a.user_name, a.seq AS first_seq, b.seq AS second_seq, b.n
FROM o a JOIN searches b ON b.seq = a.n_seq
WHERE a.item = '手套' AND b.item = '手套'
"""
