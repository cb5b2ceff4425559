"""Jobs over ``order_detail`` (order lines) and ``products`` (the catalog)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.relational import inner_join, keyed_totals, top_k
from eventide.session import work_dir
from eventide.sources.files import hour_bucket, write_bucketed_text
from eventide.sources.tables import read_table


def order_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line once, as typed rows; nulls stay null.

    The same rows come from a database with
    :func:`eventide.sources.jdbc.read_table_ranges` (``column="id"``).
    """
    df = read_table(spark, base_dir, "order_detail")
    return df.select(F.col("id").cast("long"), F.col("consumer_id").cast("long"),
                     F.col("product_id").cast("long"), F.col("num").cast("int"))


ORDER_TABLE_LOAD_SQL = """
SELECT id, consumer_id, product_id, num FROM order_detail
"""


def order_product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines joined to their product's name; unknown or null products drop."""
    lines = read_table(spark, base_dir, "order_detail").select("id", "product_id", "num")
    products = read_table(spark, base_dir, "products").select(
        F.col("id").alias("p_id"), "name")
    joined = inner_join(lines, products, "product_id", "p_id")
    return joined.select("id", "product_id", "name", "num")


ORDER_PRODUCT_LINES_SQL = """
SELECT o.id, o.product_id, p.name, o.num
FROM order_detail o JOIN products p ON o.product_id = p.id
"""


def _product_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "order_detail").select("product_id", "num")
    totals = keyed_totals(lines, "product_id", "num")
    products = read_table(spark, base_dir, "products").select(F.col("id").alias("p_id"), "name")
    return inner_join(totals, products, "product_id", "p_id")


def product_quantity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product with order lines: its name, total quantity and number of lines."""
    return _product_totals(spark, base_dir).select("product_id", "name", "total", "line_count")


PRODUCT_QUANTITY_TOTALS_SQL = """
SELECT o.product_id, p.name, CAST(SUM(o.num) AS BIGINT) AS total, COUNT(*) AS line_count
FROM order_detail o JOIN products p ON o.product_id = p.id
GROUP BY o.product_id, p.name
"""


def top_product_line(product_id: Column, name: Column, total: Column) -> Column:
    """``Top10Product{productId=P, name='N', sum=S}``, null fields written as null."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))
    return F.concat(F.lit("Top10Product{productId="), text(product_id),
                    F.lit(", name='"), text(name), F.lit("', sum="), text(total), F.lit("}"))


def top_products(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest total quantity (null totals last, ties by id)."""
    totals = _product_totals(spark, base_dir)
    best = top_k(totals, k, [F.col("total").desc_nulls_last(), F.col("product_id").asc()])
    return best.select("product_id", "name", F.col("total").alias("sum"),
                       top_product_line(F.col("product_id"), F.col("name"), F.col("total")).alias("line"))


def export_top_products(report: DataFrame, path: str) -> None:
    """Write the report's lines as text into the folder of the current wall-clock hour."""
    write_bucketed_text(report, F.col("line"), hour_bucket(F.current_timestamp()), path)


def top_products_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten products by quantity, also written as text lines into an hourly folder.

    The report is computed once and stored; the text export and the returned
    rows both read that stored copy.
    """
    root = work_dir(spark, "top_products")
    top_products(spark, base_dir).write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    export_top_products(report, f"{root}/export")
    return report


TOP_PRODUCTS_EXPORT_SQL = """
SELECT o.product_id, p.name, CAST(SUM(o.num) AS BIGINT) AS sum,
       'Top10Product{productId=' || o.product_id || ', name=''' || coalesce(p.name, 'null')
         || ''', sum=' || coalesce(CAST(SUM(o.num) AS VARCHAR), 'null') || '}' AS line
FROM order_detail o JOIN products p ON o.product_id = p.id
GROUP BY o.product_id, p.name
ORDER BY sum DESC NULLS LAST, o.product_id
LIMIT 10
"""
