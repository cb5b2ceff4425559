"""The two-level running scan equals a plain window, for any range size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir
from eventide.operators import ordered
from eventide.operators.ordered import Scan, running, with_range_id
from eventide.operators.windows import sums_by_window


def _plain(df, by, desc):
    order = F.col("seq").desc() if desc else F.col("seq")
    w = Window.partitionBy(*by).orderBy(order)
    inc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "seq",
        F.sum(F.col("value").cast("long")).over(inc).alias("s"),
        F.count(F.lit(1)).over(inc).alias("n"),
        F.max("ts_ms").over(exc).alias("m"),
        F.min("value").over(inc).alias("lo"),
    )


@pytest.mark.parametrize("rows_per_range", [1, 7, 97, 1 << 20])
@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("desc", [False, True])
def test_running_equals_window(spark, rows_per_range, by, desc):
    df = spark.read.parquet(data_dir("odd") + "/keyed_values.parquet")
    got = running(df, by=by, order=["seq"], descending=desc, rows_per_range=rows_per_range, scans={
        "s": Scan("sum", F.col("value").cast("long")),
        "n": Scan("count", F.lit(1)),
        "m": Scan("max", F.col("ts_ms"), inclusive=False),
        "lo": Scan("min", F.col("value")),
    }).select("seq", "s", "n", "m", "lo")
    want = _plain(df, by, desc)
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_far_off_value_does_not_fill_a_range(spark):
    ids = spark.range(30_000).union(spark.range(1 << 60, (1 << 60) + 1))
    sizes = [r["count"] for r in with_range_id(ids, "id", 1000, name="part").groupBy("part").count().collect()]
    assert sum(sizes) == 30_001
    assert max(sizes) <= 1200


def test_both_directions_in_one_scan(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    got = running(df, by=["key"], order=["id"], rows_per_range=9, scans={
        "before": Scan("max", F.col("id"), inclusive=False),
        "after": Scan("min", F.col("id"), inclusive=False, backward=True)})
    for r in got.collect():
        assert r.before == (r.id - 3 if r.id >= 3 else None)
        assert r.after == (r.id + 3 if r.id + 3 < 100 else None)


def _most_rows_of_a_task(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_a_task_of_a_scan_does_not_grow_with_the_input(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 50)
    got = running(spark.range(4000), order=["id"], rows_per_range=20, scans={"n": Scan("count", F.lit(1))})
    assert _most_rows_of_a_task(got) < 300
    assert got.filter("n != id + 1").count() == 0


def test_a_task_of_sliding_sums_does_not_grow_with_the_input(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 50)
    last = (F.col("id") - 1000) * 700
    last = last - F.pmod(last, F.lit(1000))
    parts = spark.range(4000).select((F.col("id") % 3).alias("key"), (last - 4000).alias("first"), last.alias("last"), "id")
    got = sums_by_window(parts, key="key", step_ms=1000, sums=["id"])
    want = parts.select("key", F.explode(F.sequence("first", "last", F.lit(1000).cast("long"))).alias("window"), "id").groupBy(
        "key", "window").agg(F.sum("id").alias("id"))
    assert got.count() == want.count() == got.intersect(want).count()
    assert _most_rows_of_a_task(got) < 500
