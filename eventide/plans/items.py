"""Jobs over ``item_feed``: items from a random item source, split by id parity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import code_points
from eventide.operators.relational import dealt_common_keys
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.batched import committed_versions
from eventide.streaming.runner import AVAILABLE_NOW, BATCH_COLUMN, await_done, write_batch

TABLE = "item_feed"


def parity_label(item_id: Column) -> Column:
    """``even`` when the lowest bit of the id is 0, else ``odd``."""
    return F.when(item_id.bitwiseAND(F.lit(1)) == 0, F.lit("even")).otherwise(F.lit("odd"))


def split_by_label(df: DataFrame, label: Column, labels: tuple[str, ...]) -> dict[str, DataFrame]:
    """One DataFrame per label: a filter each, sharing the same scan plan."""
    tagged = df.withColumn("label", label)
    return {name: tagged.filter(F.col("label") == F.lit(name)) for name in labels}


def item_parity_outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Even and odd items as two separate outputs."""
    items = read_table(spark, base_dir, TABLE).select("seq", "id", "name")
    return split_by_label(items, parity_label(F.col("id")), ("even", "odd"))


def item_parity_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver even and odd items to two separate outputs, and read both back."""
    root = work_dir(spark, "item_parity_split")
    for label, items in item_parity_outputs(spark, base_dir).items():
        items.write.mode("overwrite").parquet(f"{root}/{label}")
    even = spark.read.parquet(f"{root}/even")
    return even.unionByName(spark.read.parquet(f"{root}/odd"))


ITEM_PARITY_SPLIT_SQL = """
SELECT seq, id, name, CASE WHEN (id & 1) = 0 THEN 'even' ELSE 'odd' END AS label FROM item_feed
"""


def item_char_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items passed through unchanged, then one row per code point of the name."""
    items = read_table(spark, base_dir, TABLE).select("seq", "name")
    return items.select("seq", F.posexplode(code_points(F.col("name"))).alias("pos", "ch")).select(
        "seq", F.col("pos").cast("int"), "ch")


ITEM_CHAR_EXPLODE_SQL = """
WITH chars AS (
  SELECT seq, string_split(name, '') AS cs FROM item_feed WHERE name IS NOT NULL AND name <> ''
)
SELECT seq, CAST(unnest(generate_series(0, len(cs) - 1)) AS INTEGER) AS pos, unnest(cs) AS ch FROM chars
"""


# Folders that items of earlier batches are kept in, by a hash of their name.
NAME_BUCKETS = 64


def parity_join_sql(even_view: str, odd_view: str) -> str:
    """SQL joining even items to odd items of exactly the same name, part by part."""
    return (f"SELECT true AS is_add, e.seq AS even_seq, e.id AS even_id, e.name AS even_name, "
            f"o.seq AS odd_seq, o.id AS odd_id, o.name AS odd_name "
            f"FROM {even_view} e JOIN {odd_view} o "
            f"ON e.name = o.name AND e.left_part = o.left_part AND e.right_part = o.right_part")


def _joined_views(even: DataFrame, odd: DataFrame, prefix: str, rows_per_part: int) -> DataFrame:
    even, odd = dealt_common_keys(even, odd, "name", rows_per_part)
    even.createOrReplaceTempView(f"{prefix}_even")
    odd.createOrReplaceTempView(f"{prefix}_odd")
    return even.sparkSession.sql(parity_join_sql(f"{prefix}_even", f"{prefix}_odd"))


def parity_join(items: DataFrame, prefix: str = "items", rows_per_part: int = 100_000) -> DataFrame:
    """Split ``items`` by id parity, register both halves as views, join them in SQL."""
    halves = split_by_label(items.select("seq", "id", "name"), parity_label(F.col("id")), ("even", "odd"))
    return _joined_views(halves["even"], halves["odd"], prefix, rows_per_part)


def start_parity_join(items: DataFrame, path: str, checkpoint: str, *, rows_per_part: int = 100_000,
                      trigger: dict | None = None):
    """Write every pair of an even and an odd item of one name, in the batch that brings its second item.

    There is no time bound, so all items are kept: next to the checkpoint, one
    folder per batch, in buckets by name. A batch reads only the buckets of its own names.
    """
    history = f"{checkpoint}/items"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64("name"), F.lit(NAME_BUCKETS)).cast("int")
        new = batch.filter(F.col("name").isNotNull()).select("seq", "id", "name", bucket.alias("bucket")).persist()
        try:
            halves = split_by_label(new, parity_label(F.col("id")), ("even", "odd"))
            earlier = [v for v in committed_versions(spark, history) if v < batch_id]
            pairs = _joined_views(halves["even"], halves["odd"], "new_items", rows_per_part)
            if earlier:
                buckets = [r.bucket for r in new.select("bucket").distinct().collect()]  # at most NAME_BUCKETS
                schema = "seq long, id int, name string, v long, bucket int"
                old = spark.read.schema(schema).option("basePath", history).parquet(
                    *(f"{history}/v={v}" for v in earlier)).filter(F.col("bucket").isin(buckets))
                past = split_by_label(old.select(new.columns), parity_label(F.col("id")), ("even", "odd"))
                pairs = pairs.unionByName(_joined_views(halves["even"], past["odd"], "new_even", rows_per_part)).unionByName(
                    _joined_views(past["even"], halves["odd"], "new_odd", rows_per_part))
            write_batch(pairs, batch_id, path)
            new.write.mode("overwrite").partitionBy("bucket").parquet(f"{history}/v={batch_id}")
        finally:
            new.unpersist()

    return (items.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def item_parity_join_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the even-to-odd same-name join."""
    return parity_join(read_table(spark, base_dir, TABLE), prefix="item_batch")


ITEM_PARITY_JOIN_SQL = """
SELECT true AS is_add, e.seq AS even_seq, e.id AS even_id, e.name AS even_name,
       o.seq AS odd_seq, o.id AS odd_id, o.name AS odd_name
FROM item_feed e JOIN item_feed o ON e.name = o.name
WHERE (e.id & 1) = 0 AND (o.id & 1) = 1
"""


def item_parity_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The even-to-odd same-name join over the item stream, as an add-only change stream."""
    root = work_dir(spark, "item_parity_join")
    await_done(start_parity_join(stream_table(spark, base_dir, TABLE), f"{root}/pairs", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/pairs").drop(BATCH_COLUMN)
