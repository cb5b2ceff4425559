import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import sensors
from compare import assert_same, data_dir

CASES = [
    (sensors.watermark_trace, sensors.WATERMARK_TRACE_SQL),
    (sensors.late_reading_drop, sensors.LATE_READING_DROP_SQL),
    (sensors.sensor_average_celsius, sensors.SENSOR_AVERAGE_CELSIUS_SQL),
    (sensors.watermark_window_min, sensors.WATERMARK_WINDOW_MIN_SQL),
    (sensors.sensor_sliding_average, sensors.SENSOR_SLIDING_AVERAGE_SQL),
    (sensors.late_reading_counts, sensors.LATE_READING_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert assert_same(job(spark, base), base, sql) > 0


def test_live_average_emits_closed_windows(spark, tmp_path):
    # Made-up readings of one sensor: 32 F at 0 ms, 212 F at 500 ms, 50 F at
    # 1000 ms; a later reading far ahead moves the watermark past both windows.
    batches = [[(0, "s1", 0, 32.0), (1, "s1", 500, 212.0)], [(2, "s1", 1000, 50.0)],
               [(3, "s1", 60_000, 50.0)], [(4, "s1", 120_000, 50.0)]]
    schema = "seq long, sensor_id string, time_stamp long, temperature double"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "src" / f"c{i}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "src" / "c*"))
    q = sensors.live_sensor_average(stream).writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(str(tmp_path / "out"))
    q.awaitTermination(300)
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got[:2] == [("s1", 1000, 50.0), ("s1", 2000, 10.0)]


def test_batch_cuts_do_not_change_windows(spark, tmp_path):
    table = spark.read.parquet(data_dir("odd") + "/sensor_readings.parquet")
    bounds = table.approxQuantile("seq", [0.0, 0.2, 0.5, 0.55, 1.0], 0.0)
    for i, (low, high) in enumerate(zip([-1, *bounds[1:-1]], bounds[1:])):
        table.filter((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.parquet(str(tmp_path / f"c{i}"))
        os.utime(next((tmp_path / f"c{i}").glob("*.parquet")), (1_000_000 + i, 1_000_000 + i))
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "c*"))
    for job, sql in ((sensors.average_celsius, sensors.SENSOR_AVERAGE_CELSIUS_SQL),
                     (sensors.sliding_celsius, sensors.SENSOR_SLIDING_AVERAGE_SQL)):
        assert assert_same(job(stream), data_dir("odd"), sql) > 0
