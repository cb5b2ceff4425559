"""Jobs over ``keyed_values``: integer values per key with event and arrival time.

Each job takes ``(spark, base_dir)``, reads ``<base_dir>/keyed_values.parquet``
and returns a DataFrame. The ``*_SQL`` constants state the same result in
plain SQL over a view named ``keyed_values``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.fired import arrival_fired_parts, arrival_fired_sums
from eventide.operators.ordered import ROWS_PER_RANGE, Scan, running
from eventide.operators.running import count_window_mean, running_sum, signed_parity
from eventide.operators.windows import in_time, merged_sessions, window_start_ms
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.batched import carried_state
from eventide.streaming.parts import merged_parts
from eventide.streaming.runner import AVAILABLE_NOW, await_done, write_batch
from eventide.streaming.stateful import running_total
from eventide.streaming.watermarked import read_windows, start_windows

TABLE = "keyed_values"


def _kept(df: DataFrame) -> DataFrame:
    return df.filter(F.col("value").isNotNull())


def doubled_global_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of every value doubled, over the whole table, as a 64-bit integer."""
    df = _kept(read_table(spark, base_dir, TABLE))
    return df.agg(F.sum(F.col("value").cast("long") * 2).alias("total"))


DOUBLED_GLOBAL_SUM_SQL = """
SELECT CAST(SUM(CAST(value AS BIGINT) * 2) AS BIGINT) AS total
FROM keyed_values WHERE value IS NOT NULL
"""


def global_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of doubled values over all keys in arrival (``seq``) order."""
    df = _kept(read_table(spark, base_dir, TABLE)).select("seq", "value")
    out = running_sum(df, F.col("value").cast("long") * 2, order=["seq"])
    return out.select("seq", "running_sum")


GLOBAL_RUNNING_SUM_SQL = """
SELECT seq, CAST(SUM(CAST(value AS BIGINT) * 2) OVER (ORDER BY seq) AS BIGINT) AS running_sum
FROM keyed_values WHERE value IS NOT NULL
"""


def key_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum per key in ``seq`` order, one row per non-null value."""
    df = _kept(read_table(spark, base_dir, TABLE)).select("key", "seq", "value")
    return running_sum(df, F.col("value"), by=["key"], order=["seq"]).select(
        "key", "seq", "running_sum")


KEY_RUNNING_SUM_SQL = """
SELECT key, seq,
       CAST(SUM(CAST(value AS BIGINT)) OVER (PARTITION BY key ORDER BY seq) AS BIGINT) AS running_sum
FROM keyed_values WHERE value IS NOT NULL
"""


def parity_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum per signed parity of the value (-1, 0, 1), in ``seq`` order."""
    df = _kept(read_table(spark, base_dir, TABLE)).select(
        "seq", "value", signed_parity(F.col("value")).alias("parity"))
    return running_sum(df, F.col("value"), by=["parity"], order=["seq"]).select(
        "seq", "parity", "running_sum")


PARITY_RUNNING_SUM_SQL = """
SELECT seq, CAST(value % 2 AS INTEGER) AS parity,
       CAST(SUM(CAST(value AS BIGINT)) OVER (PARTITION BY value % 2 ORDER BY seq) AS BIGINT) AS running_sum
FROM keyed_values WHERE value IS NOT NULL
"""


def count_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, every second value emits the truncated mean of the pair."""
    df = read_table(spark, base_dir, TABLE).select("key", "seq", "value")
    return count_window_mean(df, "value", key="key", order="seq", size=2)


COUNT_WINDOW_AVERAGE_SQL = """
WITH numbered AS (
  SELECT key, seq, CAST(value AS BIGINT) AS v,
         ROW_NUMBER() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM keyed_values WHERE value IS NOT NULL
), pairs AS (
  SELECT key, (rn - 1) // 2 AS g, COUNT(*) AS c, MAX(seq) AS seq, SUM(v) AS s
  FROM numbered GROUP BY key, (rn - 1) // 2
)
SELECT key, seq,
       CAST(CASE WHEN s >= 0 THEN s // 2 ELSE -((-s) // 2) END AS BIGINT) AS avg
FROM pairs WHERE c = 2
"""


def count_window_average_ttl_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the pairwise mean whose held value expires after 10 s of arrival time."""
    df = read_table(spark, base_dir, TABLE).select("key", "seq", "value", "arrival_ts")
    return count_window_mean(df, "value", key="key", order="seq", size=2,
                             ttl_seconds=10.0, time_col="arrival_ts")


COUNT_WINDOW_AVERAGE_TTL_SQL = """
WITH kept AS (
  SELECT key, seq, CAST(value AS BIGINT) AS v, epoch_ms(arrival_ts) AS t,
         ROW_NUMBER() OVER (PARTITION BY key ORDER BY seq) AS rn,
         LAG(epoch_ms(arrival_ts)) OVER (PARTITION BY key ORDER BY seq) AS prev_t
  FROM keyed_values WHERE value IS NOT NULL
), marked AS (
  SELECT *, MAX(CASE WHEN prev_t IS NULL OR t - prev_t >= 10000 THEN rn END)
              OVER (PARTITION BY key ORDER BY seq) AS seg
  FROM kept
), pairs AS (
  SELECT key, seg, (rn - seg) // 2 AS g, COUNT(*) AS c, MAX(seq) AS seq, SUM(v) AS s
  FROM marked GROUP BY key, seg, (rn - seg) // 2
)
SELECT key, seq,
       CAST(CASE WHEN s >= 0 THEN s // 2 ELSE -((-s) // 2) END AS BIGINT) AS avg
FROM pairs WHERE c = 2
"""


def expiring_pair_means(values: DataFrame, ttl_seconds: int = 10) -> DataFrame:
    """Pairwise mean per key of a stream of values, where a held value expires ``ttl_seconds`` after it was written.

    Each batch adds its values to a table, and pairs are formed over the whole
    table in ranges of ``seq``. So files may arrive with any mix of times and
    keys, no value is dropped for its time, and a busy key is spread over tasks.
    """
    return merged_parts(_kept(values), "pair_means", lambda rows: rows, lambda rows: count_window_mean(
        rows, "value", key="key", order="seq", size=2, ttl_seconds=float(ttl_seconds), time_col="arrival_ts"))


def count_window_average_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise mean per key over the value stream, with a 10 s time-to-live on held values."""
    return expiring_pair_means(stream_table(spark, base_dir, TABLE).select("key", "seq", "value", "arrival_ts"))


def live_key_running_sum(values: DataFrame) -> DataFrame:
    """Stream form of the per-key running sum: one output per value, from per-key state."""
    kept = values.filter(F.col("value").isNotNull())
    return running_total(kept, key="key", order=["seq"], value="value", out="running_sum",
                         keep=["key", "seq"])


def _in_second_windows(values: DataFrame) -> DataFrame:
    return _kept(values).select("seq", F.col("value").cast("long").alias("value"), signed_parity(F.col("value")).cast("int").alias("parity"),
                                window_start_ms(F.col("ts_ms"), 1000).alias("window_start"))


FIRED_COLUMNS = {"key": "parity", "order": "seq", "window_start": "window_start", "value": "value"}


def arrival_fired_window(spark: SparkSession, base_dir: str, rows_per_range: int = ROWS_PER_RANGE, **sizes) -> DataFrame:
    """Per parity, 1 s event-time sums fired by arrival rather than by a watermark.

    A row flushes every held window of its parity that starts before its own
    window; a late row reopens a window, giving a second partial sum.
    """
    out = arrival_fired_sums(_in_second_windows(read_table(spark, base_dir, TABLE)), rows_per_range=rows_per_range,
                             **FIRED_COLUMNS, **sizes)
    return out.select(F.col("parity").cast("int"), "window_start", "sum",
                      F.col("fired_by").alias("fired_by_seq"))


def start_arrival_fired(values: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """The same sums on a stream, each written in the batch whose row fires it.

    Windows still held after a batch are kept next to the checkpoint, one partial
    sum each. Files must arrive in order of ``seq``.
    """
    held = f"{checkpoint}/held"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = _in_second_windows(batch)
        parts = arrival_fired_parts(rows.unionByName(carried_state(batch.sparkSession, held, batch_id, rows.schema)),
                                    **FIRED_COLUMNS).persist()
        try:
            write_batch(parts.filter("fired_by IS NOT NULL").select(
                F.col("parity").cast("int"), "window_start", "sum", F.col("fired_by").alias("fired_by_seq")), batch_id, path)
            parts.filter("fired_by IS NULL").select(
                F.col("last").alias("seq"), F.col("sum").alias("value"), F.col("parity").cast("int"), "window_start").write.mode(
                "overwrite").parquet(f"{held}/v={batch_id}")
        finally:
            parts.unpersist()

    return (values.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


# Each value is emitted with its window by the first later value of its parity
# whose window starts later (tested against the sequential held-window map).
ARRIVAL_FIRED_WINDOW_SQL = """
WITH v AS (
  SELECT seq, CAST(value AS BIGINT) AS value, CAST(value % 2 AS INTEGER) AS parity,
         ts_ms - (((ts_ms % 1000) + 1000) % 1000) AS window_start
  FROM keyed_values WHERE value IS NOT NULL
), fired AS (
  SELECT v.*, (SELECT MIN(x.seq) FROM v x WHERE x.parity = v.parity AND x.seq > v.seq
                                          AND x.window_start > v.window_start) AS fired_by_seq
  FROM v
)
SELECT parity, window_start, CAST(SUM(value) AS BIGINT) AS sum, fired_by_seq
FROM fired WHERE fired_by_seq IS NOT NULL
GROUP BY parity, window_start, fired_by_seq
"""


def monotonic_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamp each row with the running maximum event time; watermark 500 ms behind."""
    df = read_table(spark, base_dir, TABLE).select("seq", "ts_ms")
    out = running(df, order=["seq"], scans={"stamp_ms": Scan("max", F.col("ts_ms"))})
    return out.select("seq", "ts_ms", "stamp_ms",
                      (F.col("stamp_ms") - F.lit(500)).alias("watermark_ms"))


MONOTONIC_EVENT_TIME_SQL = """
SELECT seq, ts_ms, MAX(ts_ms) OVER (ORDER BY seq) AS stamp_ms,
       MAX(ts_ms) OVER (ORDER BY seq) - 500 AS watermark_ms
FROM keyed_values
"""


def start_parity_windows(values: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Sums per parity and second of event time on a stream, each written once the watermark passes its end."""
    def part(rows: DataFrame) -> DataFrame:
        return _kept(in_time(rows, "ts_ms", 1000)).select(
            "window_end", signed_parity(F.col("value")).alias("type"), F.col("value").cast("long").alias("sum"))

    return start_windows(values, part, lambda parts: parts.groupBy("window_end", "type").agg(F.sum("sum").alias("sum")),
                         path, checkpoint, closes=F.col("window_end"), event_ms="ts_ms", order="seq", delay_ms=500, trigger=trigger)


def event_time_parity_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per parity and 1 s event-time window, the sum of values kept by a 500 ms watermark.

    Every row, null values included, advances the watermark; rows whose window
    the watermark had already closed are dropped. Reported as
    (window_end, type, sum).
    """
    root = work_dir(spark, "event_time_parity")
    values = stream_table(spark, base_dir, TABLE).select("seq", "ts_ms", "value")
    await_done(start_parity_windows(values, f"{root}/windows", f"{root}/checkpoint"))
    return read_windows(spark, f"{root}/windows", ended=True)


EVENT_TIME_PARITY_SUM_SQL = """
WITH traced AS (
  SELECT seq, ts_ms, value,
         MAX(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 500 AS wm_before,
         ts_ms - (((ts_ms % 1000) + 1000) % 1000) + 1000 AS window_end
  FROM keyed_values
)
SELECT window_end, CAST(value % 2 AS INTEGER) AS type, CAST(SUM(CAST(value AS BIGINT)) AS BIGINT) AS sum
FROM traced
WHERE value IS NOT NULL AND NOT coalesce(wm_before >= window_end, false)
GROUP BY window_end, value % 2
"""


def processing_time_parity_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per parity, the sum of values in 400 ms windows of arrival time."""
    values = _kept(stream_table(spark, base_dir, TABLE)).select("value", "arrival_ts")
    return merged_parts(values, "arrival_parity", parity_arrival_windows, lambda parts: parts.groupBy(
        "parity", "window_start", "window_end").agg(F.sum("sum").alias("sum")))


def parity_arrival_windows(df: DataFrame) -> DataFrame:
    """Sum per signed parity per 400 ms window of ``arrival_ts``; batch or stream."""
    return (df.groupBy(signed_parity(F.col("value")).alias("parity"),
                       F.window("arrival_ts", "400 milliseconds").alias("w"))
            .agg(F.sum(F.col("value").cast("long")).alias("sum"))
            .select("parity", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "sum"))


PROCESSING_TIME_PARITY_SUM_SQL = """
SELECT CAST(value % 2 AS INTEGER) AS parity,
       make_timestamp((epoch_ms(arrival_ts) // 400) * 400 * 1000) AS window_start,
       make_timestamp(((epoch_ms(arrival_ts) // 400) * 400 + 400) * 1000) AS window_end,
       CAST(SUM(CAST(value AS BIGINT)) AS BIGINT) AS sum
FROM keyed_values WHERE value IS NOT NULL
GROUP BY 1, 2, 3
"""


def activity_sessions(values: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Bursts of a stream of values per key; ``gap_seconds`` without a value end one."""
    def merge(spans: DataFrame) -> DataFrame:
        return merged_sessions(spans, key="key", gap=gap_seconds * 1_000_000)

    arrival = F.unix_micros("arrival_ts")
    spans = _kept(values).select("key", arrival.alias("first"), arrival.alias("last"), F.lit(1).cast("long").alias("rows"),
                                 F.col("value").cast("long").alias("sum"))
    return merged_parts(spans, "sessions", merge, merge)


def key_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and sum of each burst of values per key, ended by ten seconds of silence."""
    return activity_sessions(stream_table(spark, base_dir, TABLE)).select(
        "key", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
        F.col("rows").alias("value_count"), "sum")


KEY_ACTIVITY_SESSIONS_SQL = """
WITH v AS (
  SELECT key, arrival_ts, value, seq, epoch_us(arrival_ts)
           - LAG(epoch_us(arrival_ts)) OVER (PARTITION BY key ORDER BY arrival_ts, seq) AS silence
  FROM keyed_values WHERE value IS NOT NULL
), s AS (
  SELECT *, COUNT(CASE WHEN silence >= 10000000 THEN 1 END) OVER (PARTITION BY key ORDER BY arrival_ts, seq) AS session
  FROM v
)
SELECT key, MIN(arrival_ts) AS session_start, MAX(arrival_ts) AS session_end, COUNT(*) AS value_count,
       CAST(SUM(value) AS BIGINT) AS sum
FROM s GROUP BY key, session
"""
