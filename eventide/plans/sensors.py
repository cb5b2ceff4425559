"""Jobs over ``sensor_readings``: temperatures with out-of-order event times.

The watermark is the largest event time seen so far over all sensors, minus
five seconds. Late readings are those whose window the watermark had already
closed when they arrived. Window jobs read the readings as a stream and judge
lateness exactly per row, wherever micro-batches are cut (see
:mod:`eventide.streaming.parts`). :func:`live_sensor_average` uses Spark's own
watermark instead, which moves once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import RANGE_COLUMN
from eventide.operators.windows import (in_time, live_tumbling, mark_late, sums_by_window, window_start_ms,
                                        with_watermark_trace)
from eventide.sources.tables import read_table, stream_table
from eventide.session import work_dir
from eventide.streaming.parts import merged_parts
from eventide.streaming.runner import await_done
from eventide.streaming.watermarked import read_windows, start_windows

TABLE = "sensor_readings"
DELAY_MS = 5000


def celsius(fahrenheit: Column) -> Column:
    return (fahrenheit - F.lit(32)) * F.lit(5) / F.lit(9)


def windows_of(readings: DataFrame, name: str, part, merge) -> DataFrame:
    """Merge the parts of a stream of readings whose rows carry the watermark before them."""
    return merged_parts(readings, name, part, merge, event_ms="time_stamp", order="seq", delay_ms=DELAY_MS)


def closed_windows(readings: DataFrame, name: str, part, merge, closes) -> DataFrame:
    """Windows of a stream of readings, each written once the watermark passes its end, and at the end those still open."""
    root = work_dir(readings.sparkSession, name)
    await_done(start_windows(readings, part, merge, f"{root}/windows", f"{root}/checkpoint", closes=closes,
                             event_ms="time_stamp", order="seq", delay_ms=DELAY_MS))
    return read_windows(readings.sparkSession, f"{root}/windows", ended=True)


def _sums(rows: DataFrame, *by: str) -> DataFrame:
    warmth = celsius(F.col("temperature"))
    return rows.groupBy("sensor_id", *by).agg(F.sum(warmth).alias("total"), F.count(warmth).alias("n"))


def watermark_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's event time and the watermark right after it."""
    df = read_table(spark, base_dir, TABLE).select("seq", "time_stamp")
    traced = with_watermark_trace(df, "time_stamp", order="seq", delay_ms=DELAY_MS)
    return traced.select("seq", "time_stamp", "watermark_ms")


WATERMARK_TRACE_SQL = """
SELECT seq, time_stamp, MAX(time_stamp) OVER (ORDER BY seq) - 5000 AS watermark_ms
FROM sensor_readings
"""


def late_reading_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks the readings a 5 s watermark drops as too late for their 5 s window."""
    df = read_table(spark, base_dir, TABLE).select("seq", "sensor_id", "time_stamp")
    marked = mark_late(df, "time_stamp", order="seq", delay_ms=DELAY_MS, size_ms=5000)
    return marked.select("seq", "sensor_id", "time_stamp", "window_end", "watermark_before", "is_late")


LATE_READING_DROP_SQL = """
WITH t AS (
  SELECT seq, sensor_id, time_stamp,
         time_stamp - (((time_stamp % 5000) + 5000) % 5000) + 5000 AS window_end,
         MAX(time_stamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000
           AS watermark_before
  FROM sensor_readings
)
SELECT seq, sensor_id, time_stamp, window_end, watermark_before,
       coalesce(watermark_before >= window_end, false) AS is_late
FROM t
"""


def average_celsius(readings: DataFrame) -> DataFrame:
    """Mean Celsius per sensor and 1 s window of a stream of readings, without late ones."""
    sums = closed_windows(
        readings, "sensor_average", lambda rows: _sums(in_time(rows, "time_stamp", 1000), "window_end"),
        lambda parts: parts.groupBy("sensor_id", "window_end").agg(F.sum("total").alias("total"), F.sum("n").alias("n")),
        closes=F.col("window_end"))
    return sums.select("sensor_id", "window_end", F.try_divide("total", "n").alias("avg_celsius"))


def sensor_average_celsius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Celsius per sensor per 1 s event-time window, after late readings drop."""
    return average_celsius(stream_table(spark, base_dir, TABLE))


SENSOR_AVERAGE_CELSIUS_SQL = """
WITH t AS (
  SELECT sensor_id, temperature,
         time_stamp - (((time_stamp % 1000) + 1000) % 1000) + 1000 AS window_end,
         MAX(time_stamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000
           AS watermark_before
  FROM sensor_readings
)
SELECT sensor_id, window_end, AVG((temperature - 32) * 5 / 9) AS avg_celsius
FROM t WHERE NOT coalesce(watermark_before >= window_end, false)
GROUP BY sensor_id, window_end
"""


def live_sensor_average(readings: DataFrame) -> DataFrame:
    """Streaming form: 5 s watermark on event time, 1 s windows, stamped with the end."""
    timed = readings.withColumn("event_time", F.timestamp_millis(F.col("time_stamp")))
    agg = live_tumbling(timed, "event_time", keys=["sensor_id"], size="1 second", delay="5 seconds",
                        aggs=[F.avg(celsius(F.col("temperature"))).alias("avg_celsius")])
    return agg.select("sensor_id", F.unix_millis(F.col("window.end")).alias("window_end"), "avg_celsius")


def sliding_celsius(readings: DataFrame, size_ms: int = 10_000, slide_ms: int = 1000) -> DataFrame:
    """Mean Celsius per sensor and sliding window of a stream of readings.

    A reading is late only for those of its windows that had closed. Readings are
    summed per slide and first open window before they go to all their windows,
    within the ranges that their watermarks were found in, so they aren't moved again.
    """
    def part(rows: DataFrame) -> DataFrame:
        slide = window_start_ms(F.col("time_stamp"), slide_ms)
        still_open = F.greatest(slide, window_start_ms(F.col("watermark_before"), slide_ms)) + slide_ms
        return _sums(rows.withColumns({"last": slide + size_ms, "first": still_open})
                     .filter("first <= last"), "first", "last", RANGE_COLUMN).drop(RANGE_COLUMN)

    def merge(parts: DataFrame) -> DataFrame:
        sums = sums_by_window(parts, key="sensor_id", step_ms=slide_ms, sums=["total", "n"])
        return sums.select("sensor_id", F.col("window").alias("window_end"), F.try_divide("total", "n").alias("avg_celsius"))

    return windows_of(readings, "sensor_sliding", part, merge)


def sensor_sliding_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Celsius per sensor over 10 s event-time windows that slide by 1 s."""
    return sliding_celsius(stream_table(spark, base_dir, TABLE))


SENSOR_SLIDING_AVERAGE_SQL = """
WITH t AS (
  SELECT sensor_id, time_stamp, temperature,
         MAX(time_stamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_before
  FROM sensor_readings
), w AS (
  SELECT *, time_stamp - (((time_stamp % 1000) + 1000) % 1000) + k * 1000 AS window_end FROM t, range(1, 11) AS r(k)
)
SELECT sensor_id, window_end, AVG((temperature - 32) * 5 / 9) AS avg_celsius
FROM w WHERE NOT coalesce(watermark_before >= window_end, false)
GROUP BY sensor_id, window_end
"""


def watermark_window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 5 s window, the kept reading with the earliest time (then smallest seq)."""
    def earliest(rows: DataFrame) -> DataFrame:
        reading = F.struct("time_stamp", "seq", "temperature")
        return rows.groupBy("sensor_id", "window_start").agg(F.min(reading).alias("r")).select(
            "sensor_id", "window_start", "r.seq", "r.time_stamp", "r.temperature")

    return closed_windows(stream_table(spark, base_dir, TABLE), "window_min",
                          lambda rows: earliest(in_time(rows, "time_stamp", 5000)), earliest,
                          closes=F.col("window_start") + 5000)


WATERMARK_WINDOW_MIN_SQL = """
WITH t AS (
  SELECT seq, sensor_id, time_stamp, temperature,
         time_stamp - (((time_stamp % 5000) + 5000) % 5000) AS window_start,
         MAX(time_stamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000
           AS watermark_before
  FROM sensor_readings
), kept AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sensor_id, window_start ORDER BY time_stamp, seq) AS rn
  FROM t WHERE NOT coalesce(watermark_before >= window_start + 5000, false)
)
SELECT sensor_id, window_start, seq, time_stamp, temperature FROM kept WHERE rn = 1
"""


def late_reading_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings, how many the 5 s watermark drops as late, and the
    largest lateness behind the watermark, to see which sources lose data."""
    df = read_table(spark, base_dir, TABLE).select("seq", "sensor_id", "time_stamp")
    marked = mark_late(df, "time_stamp", order="seq", delay_ms=DELAY_MS, size_ms=1000)
    behind = F.when(F.col("is_late"), F.col("watermark_before") - F.col("time_stamp"))
    return marked.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("is_late"), True)).alias("late"),
        F.max(behind).alias("max_behind_ms"))


LATE_READING_COUNTS_SQL = """
WITH t AS (
  SELECT sensor_id, time_stamp,
         time_stamp - (((time_stamp % 1000) + 1000) % 1000) + 1000 AS window_end,
         MAX(time_stamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000
           AS watermark_before
  FROM sensor_readings
)
SELECT sensor_id, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE watermark_before >= window_end) AS late,
       MAX(CASE WHEN watermark_before >= window_end THEN watermark_before - time_stamp END) AS max_behind_ms
FROM t GROUP BY sensor_id
"""
