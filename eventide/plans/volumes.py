"""Jobs over ``volume_lines``: raw ``id,type,volume,date`` lines from an event feed.

A small valid event (volume below 10) directly followed by a large valid event
(volume above 100) is a spike. In arrival order the sequence is all parsed
events by ``seq``; in event-time order it is all parsed events by
``(event_ms, seq)``, optionally limited to pairs less than ten seconds apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import parse_volume_lines
from eventide.operators.patterns import strict_pairs
from eventide.streaming.batched import pairs_step, start_keyed_pairs
from eventide.streaming.runner import await_done, write_batch
from eventide.streaming.topics import PLACE, in_topic_order
from eventide.streaming.watermarked import held_pairs, start_released_pairs
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table

TABLE = "volume_lines"
SPIKE_WITHIN_MS = 10_000


def small_valid() -> Column:
    return (F.col("type") == F.lit("valid")) & (F.col("volume") < 10)


def large_valid() -> Column:
    return (F.col("type") == F.lit("valid")) & (F.col("volume") > 100)


def parsed_events(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, base_dir, TABLE).select("seq", "line")
    return parse_volume_lines(lines)


def volume_line_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed events from the raw lines; unparsable lines are written to a quarantine table."""
    events, quarantine = parsed_events(spark, base_dir)
    quarantine.select("seq", "line").write.mode("overwrite").parquet(work_dir(spark, "volume_quarantine"))
    return events.select("seq", "event_id", "type", "volume", "event_ms")


_PARSE_SQL = """
WITH f AS (
  SELECT seq, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fs
  FROM volume_lines
), p AS (
  SELECT seq, fs[1] AS event_id, fs[2] AS type,
         CASE WHEN regexp_full_match(fs[3], '-?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS volume,
         CASE WHEN regexp_full_match(fs[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(fs[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
              THEN epoch_ms(try_strptime(fs[4], '%Y-%m-%d %H:%M:%S')) ELSE 0 END AS event_ms
  FROM f WHERE len(fs) >= 3
), events AS (
  SELECT * FROM p WHERE volume IS NOT NULL
)"""

VOLUME_LINE_PARSE_SQL = _PARSE_SQL + """
SELECT seq, event_id, type, volume, CAST(event_ms AS BIGINT) AS event_ms FROM events
"""


def spike_pairs(events: DataFrame, *, event_time: bool, within_ms: int | None = None) -> DataFrame:
    """Spikes in ``seq`` order, or in ``(event_ms, seq)`` order when ``event_time``."""
    order = ["event_ms", "seq"] if event_time else ["seq"]
    pairs = strict_pairs(events.select("seq", "event_id", "type", "volume", "event_ms"),
                         small_valid(), large_valid(), order=order, balanced=event_time)
    return spike_columns(pairs, within_ms)


def spike_columns(pairs: DataFrame, within_ms: int | None = None) -> DataFrame:
    """The places and ids of pairs of events, without those ``within_ms`` or more apart."""
    if within_ms is not None:
        pairs = pairs.filter(F.col("second.event_ms") - F.col("first.event_ms") < F.lit(within_ms))
    return pairs.select(F.col("first.seq").alias("first_seq"), F.col("second.seq").alias("second_seq"),
                        F.col("first.event_id").alias("first_id"), F.col("second.event_id").alias("second_id"))


def start_topic_spikes(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, partitions: int = 1):
    """Spikes among parsed events of a topic's text lines, in topic order.

    The topic's events are one sequence, ordered by offset, or, with several
    ``partitions``, as :mod:`eventide.streaming.topics` orders them. The last
    parsed event is carried between micro-batches, so a spike spanning two
    batches is found. Unparsable lines are not events and never break adjacency.
    """
    def flagged(records: DataFrame) -> DataFrame:
        place = [F.col(c).alias(f"__{c}") for c in PLACE if c in records.columns]
        lines = records.select(F.col("offset").alias("seq"), F.col("value").cast("string").alias("line"), *place)
        events, _ = parse_volume_lines(lines)
        return events.select("seq", "event_id", small_valid().alias("__a"), large_valid().alias("__b"), F.lit(0).alias("__all"),
                             *(c for c in events.columns if c in ("__at", "__partition")))

    def sink(pairs: DataFrame, batch_id: int) -> None:
        write_batch(pairs.select(F.col("first.seq").alias("first_seq"), F.col("second.seq").alias("second_seq"),
                                 F.col("first.event_id").alias("first_id"),
                                 F.col("second.event_id").alias("second_id")), batch_id, path)

    pairs = {"key": "__all", "first": "__a", "second": "__b", "state": f"{checkpoint}/last", "sink": sink}
    if partitions == 1:
        return start_keyed_pairs(flagged(records), order="seq", checkpoint=checkpoint, trigger=trigger, **pairs)
    step = pairs_step(flagged(records.withColumn("at", F.col("timestamp"))), order=["__at", "__partition", "seq"], **pairs)
    return in_topic_order(records, lambda batch, batch_id: step(flagged(batch), batch_id), checkpoint,
                          partitions=partitions, trigger=trigger)


def volume_spike_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spikes among parsed events in arrival order."""
    events, _ = parsed_events(spark, base_dir)
    return spike_pairs(events, event_time=False)


def volume_spike_within_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spikes in event-time order, under ten seconds apart, with no late-event drop."""
    events, _ = parsed_events(spark, base_dir)
    return spike_pairs(events, event_time=True, within_ms=SPIKE_WITHIN_MS)


def released_spikes(lines: DataFrame, path: str, trigger: dict | None = None) -> DataFrame:
    """Spikes under ten seconds apart in a stream of raw lines, in event-time order and without late events.

    Spikes are written below ``path`` as the watermark, five seconds behind,
    passes them. With the default trigger, which ends with the input, the result
    also has those that are still held then.
    """
    events, _ = parse_volume_lines(lines)
    events = events.select("seq", "event_id", "type", "volume", "event_ms")
    shape = {"first": small_valid(), "second": large_valid(), "event_ms": "event_ms", "order": "seq"}
    query = start_released_pairs(events, f"{path}/spikes", f"{path}/checkpoint", delay_ms=5000, trigger=trigger, **shape)
    await_done(query)
    released = events.sparkSession.read.parquet(f"{path}/spikes").select("first", "second")
    return spike_columns(released.unionByName(held_pairs(events, f"{path}/checkpoint", **shape)), SPIKE_WITHIN_MS)


def volume_spike_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spikes under ten seconds apart on the live, out-of-order stream of lines."""
    lines = stream_table(spark, base_dir, TABLE).select("seq", "line")
    return released_spikes(lines, work_dir(spark, "volume_spikes"))


VOLUME_SPIKE_PAIRS_SQL = _PARSE_SQL + """,
o AS (SELECT *, LEAD(seq) OVER (ORDER BY seq) AS n_seq FROM events)
SELECT a.seq AS first_seq, b.seq AS second_seq, a.event_id AS first_id, b.event_id AS second_id
FROM o a JOIN events b ON b.seq = a.n_seq
WHERE a.type = 'valid' AND a.volume < 10 AND b.type = 'valid' AND b.volume > 100
"""

VOLUME_SPIKE_WITHIN_REPLAY_SQL = _PARSE_SQL + """,
o AS (SELECT *, LEAD(seq) OVER (ORDER BY event_ms, seq) AS n_seq FROM events)
SELECT a.seq AS first_seq, b.seq AS second_seq, a.event_id AS first_id, b.event_id AS second_id
FROM o a JOIN events b ON b.seq = a.n_seq
WHERE a.type = 'valid' AND a.volume < 10 AND b.type = 'valid' AND b.volume > 100
  AND b.event_ms - a.event_ms < 10000
"""

# The live job drops events at or behind the watermark before matching.
VOLUME_SPIKE_WITHIN_SQL = _PARSE_SQL + """,
w AS (
  SELECT *, MAX(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM events
), kept AS (SELECT * FROM w WHERE wm IS NULL OR event_ms > wm),
o AS (SELECT *, LEAD(seq) OVER (ORDER BY event_ms, seq) AS n_seq FROM kept)
SELECT a.seq AS first_seq, b.seq AS second_seq, a.event_id AS first_id, b.event_id AS second_id
FROM o a JOIN kept b ON b.seq = a.n_seq
WHERE a.type = 'valid' AND a.volume < 10 AND b.type = 'valid' AND b.volume > 100
  AND b.event_ms - a.event_ms < 10000
"""
