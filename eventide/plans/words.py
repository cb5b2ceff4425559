"""Word-count jobs over ``text_lines`` (a line stream with arrival times)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import NON_WORD_RUN, SPACE, split_tokens
from eventide.operators.ordered import dealt
from eventide.operators.relational import word_count
from eventide.operators.running import running_count
from eventide.operators.windows import sums_by_window
from eventide.session import work_dir
from eventide.sources.files import hour_bucket, read_bucketed_text, start_bucketed_text
from eventide.sources.kafka import values_as_text
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.batched import start_item_counts, totals_step
from eventide.streaming.parts import merged_parts
from eventide.streaming.runner import await_done, read_latest, start_changelog, write_batch
from eventide.streaming.stateful import running_total
from eventide.streaming.topics import in_topic_order

TABLE = "text_lines"


def tokens(lines: DataFrame, delimiter: str = SPACE, *, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token of ``value``: the ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return lines.select(*keep, F.posexplode(split_tokens(F.col("value"), delimiter)).alias("pos", "token"))


def token_lists(lines: DataFrame) -> DataFrame:
    """Each line's ``line_id`` and all its space-separated tokens, as ``items``."""
    return lines.select("line_id", split_tokens(F.col("value"), SPACE).alias("items"))


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token over all lines, splitting on runs of non-word characters."""
    lines = read_table(spark, base_dir, TABLE).select("value")
    words = lines.select(F.explode(split_tokens(F.col("value"), NON_WORD_RUN)).alias("word"))
    return word_count(words)


def token_rows_sql(regex: str, extra: str = "") -> str:
    """SQL CTE ``tokens(line_id, [extra,] token, pos)`` with the same splitting rule."""
    cols = f"line_id, {extra}," if extra else "line_id,"
    return f"""
WITH parts AS (
  SELECT {cols} value, regexp_replace(value, '({regex})+$', '') AS stripped FROM text_lines
), arrays AS (
  SELECT {cols}
         CASE WHEN value = '' THEN [''] WHEN stripped = '' THEN []::VARCHAR[]
              ELSE string_split_regex(stripped, '{regex}') END AS toks
  FROM parts
), tokens AS (
  SELECT {cols} unnest(toks) AS token, unnest(generate_series(0, len(toks) - 1)) AS pos FROM arrays
)"""


BATCH_WORD_COUNT_SQL = token_rows_sql("[^A-Za-z0-9_]+") + """
SELECT token AS word, COUNT(*) AS count FROM tokens GROUP BY token
"""


def sql_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same count through SQL: tokens as a view named ``wordcount``, summed by a query."""
    lines = read_table(spark, base_dir, TABLE).select("value")
    words = lines.select(F.explode(split_tokens(F.col("value"), NON_WORD_RUN)).alias("word"),
                         F.lit(1).cast("long").alias("count"))
    words.createOrReplaceTempView("wordcount")
    result = spark.sql("SELECT word, CAST(SUM(count) AS BIGINT) AS count FROM wordcount GROUP BY word")
    return result.select(F.col("word").cast("string"), F.col("count").cast("long"))


SQL_WORD_COUNT_SQL = BATCH_WORD_COUNT_SQL


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per space-separated token of each line, with its 0-based position."""
    lines = read_table(spark, base_dir, TABLE).select("line_id", "value")
    return tokens(lines).select("line_id", F.col("pos").cast("int"), "token")


LINE_TOKENS_SQL = token_rows_sql(" ") + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM tokens
"""


def running_word_counts(token_rows: DataFrame) -> DataFrame:
    """Add ``count``: occurrences of the token's word up to it, in (line_id, pos) order."""
    words = token_rows.withColumnRenamed("token", "word")
    return running_count(words, by=["word"], order=["line_id", "pos"], name="count")


def running_word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token with its word's count so far, in (line_id, pos) order, in one batch."""
    lines = read_table(spark, base_dir, TABLE).select("line_id", "value")
    out = running_word_counts(tokens(lines))
    return out.select("line_id", F.col("pos").cast("int"), "word", "count")


def start_running_word_count(lines: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None,
                             console_rows: int = 20):
    """Per-token update stream of a word count over a line stream.

    Every token emits its word's new count; each batch of updates goes to the
    change log at ``path`` and, with ``console_rows``, to the console.
    """
    def sink(rows: DataFrame, batch_id: int) -> None:
        updates = rows.select("line_id", F.col("pos").cast("int").alias("pos"), "word", "count").persist()
        try:
            write_batch(updates, batch_id, path)
            if console_rows:
                updates.show(console_rows, truncate=False)
        finally:
            updates.unpersist()

    return start_item_counts(token_lists(lines), key="word", order="line_id", state=f"{checkpoint}/totals",
                             checkpoint=checkpoint, sink=sink, trigger=trigger)


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of the line stream emits its word's new count, in arrival order."""
    root = work_dir(spark, "running_word_count")
    lines = stream_table(spark, base_dir, TABLE).select("line_id", "value")
    await_done(start_running_word_count(lines, f"{root}/updates", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/updates").select("line_id", "pos", "word", "count")


RUNNING_WORD_COUNT_SQL = token_rows_sql(" ") + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, token AS word,
       COUNT(*) OVER (PARTITION BY token ORDER BY line_id, pos) AS count
FROM tokens
"""

SPACE_WORD_COUNT_SQL = token_rows_sql(" ") + """
SELECT token AS word, COUNT(*) AS count FROM tokens GROUP BY token
"""


# ---- stream forms --------------------------------------------------------------

def start_word_count(lines: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None,
                     console_rows: int = 20):
    """Continuously updated count per space-separated token of a line stream.

    Counts are Spark streaming state, checkpointed with the query at every
    trigger (pass ``{"processingTime": "5 seconds"}`` for a live job) to the
    durable ``checkpoint`` folder, which is kept after the query stops.
    Restarting with it resumes from the last committed batch: nothing is lost
    or counted twice. Each batch's updated counts go to the change log at
    ``path`` and, with ``console_rows``, to the console.
    """
    counts = word_count(tokens(lines, keep=()).withColumnRenamed("token", "word"))
    return start_changelog(counts, path, checkpoint, output_mode="update", trigger=trigger,
                           console_rows=console_rows)


def checkpointed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the line stream, kept in checkpointed streaming state."""
    root = work_dir(spark, "word_count")
    lines = stream_table(spark, base_dir, TABLE).select("line_id", "value")
    await_done(start_word_count(lines, f"{root}/counts", f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/counts", ["word"]).select("word", F.col("count").cast("long"))


CHECKPOINTED_WORD_COUNT_SQL = SPACE_WORD_COUNT_SQL


def second_counts(lines: DataFrame) -> DataFrame:
    """Token counts per whole second of ``arrival_ts``: the partial counts every sliding window is made of.

    Tokens are dealt to as many tasks as the length of the text calls for.
    """
    words = tokens(lines, keep=("arrival_ts",)).select(F.date_trunc("second", "arrival_ts").alias("second"),
                                                       F.col("token").alias("word"))
    length = lines.agg(F.sum(F.length("value"))).first()[0] or 0
    return dealt(words, length // 8, "second", "word").groupBy("second", "word").agg(F.count(F.lit(1)).alias("count"))


def slide_seconds(per_second: DataFrame, size_seconds: int = 5) -> DataFrame:
    """Windows of ``size_seconds`` starting every second, summed from per-second counts."""
    last = F.unix_millis("second")
    parts = per_second.select("word", (last - (size_seconds - 1) * 1000).alias("first"), last.alias("last"), "count")
    summed = sums_by_window(parts, key="word", step_ms=1000, sums=["count"])
    return summed.select(F.timestamp_millis("window").alias("window_start"),
                         F.timestamp_millis(F.col("window") + size_seconds * 1000).alias("window_end"), "word", "count")


def sliding_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts in 5 s windows sliding by 1 s over the line stream's arrival time.

    Each batch writes its own counts per second and word, so the stream keeps no
    state, and lines count however late their file comes. A window is the sum of
    its five seconds.
    """
    return sliding_totals(stream_table(spark, base_dir, TABLE))


def sliding_totals(lines: DataFrame) -> DataFrame:
    """Run a line stream to its end, then count its words in the sliding windows."""
    return merged_parts(lines.select("arrival_ts", "value"), "sliding_word_count", second_counts, slide_seconds)


SLIDING_WORD_COUNT_SQL = token_rows_sql(" ", extra="arrival_ts") + """,
starts AS (
  SELECT token, (epoch_ms(arrival_ts) // 1000) * 1000 - k * 1000 AS ws
  FROM tokens, range(0, 5) AS r(k)
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       token AS word, COUNT(*) AS count
FROM starts GROUP BY ws, token
"""


def stream_running_word_counts(token_rows: DataFrame) -> DataFrame:
    """Stream form of :func:`running_word_counts`: per-token counts from per-word state."""
    return running_total(token_rows.withColumnRenamed("token", "word"), key="word", order=["line_id", "pos"],
                         value=None, out="count", keep=["line_id", "pos", "word"])


def archive_lines(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Archive a line stream as text, one folder per hour of ``arrival_ts``.

    Each archived line is ``<line_id>\\t<value>``, so lines can be traced back
    to their source position; the sink's commit log writes each line once.
    """
    text = F.concat(F.col("line_id").cast("string"), F.lit("\t"), F.col("value"))
    return start_bucketed_text(lines, text, hour_bucket(F.col("arrival_ts")), path, checkpoint, trigger)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archive read back: bucket, line_id and the original value."""
    raw = read_bucketed_text(spark, path)
    return raw.select("bucket", F.substring_index("value", "\t", 1).cast("long").alias("line_id"),
                      F.expr("substr(value, instr(value, '\t') + 1)").alias("value"))


def bucketed_line_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the line stream into hourly folders, then read the archive back."""
    root = work_dir(spark, "line_archive")
    lines = stream_table(spark, base_dir, TABLE).select("line_id", "arrival_ts", "value")
    await_done(archive_lines(lines, f"{root}/archive", f"{root}/checkpoint"))
    return read_archive(spark, f"{root}/archive")


BUCKETED_LINE_ARCHIVE_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket, line_id, value FROM text_lines
"""


# ---- topic forms -----------------------------------------------------------------

def topic_lines(records: DataFrame) -> DataFrame:
    """Lines from topic records: ``value`` as text, ``line_id`` = the record offset."""
    text = values_as_text(records)
    return text.select(F.col("offset").alias("line_id"), "value")


def start_topic_word_count(records: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None,
                           console_rows: int = 20):
    """Checkpointed running word count over a topic's lines; source offsets and
    counts are checkpointed together, so a restart resumes without loss."""
    return start_word_count(topic_lines(records), path, checkpoint, trigger=trigger, console_rows=console_rows)


def relay_messages(counted: DataFrame) -> DataFrame:
    """One message per token: ``{"count": n, "word": w}`` with the word's count so far."""
    partition = [c for c in ("partition",) if c in counted.columns]
    return counted.select(*partition, "line_id", F.col("pos").cast("int").alias("pos"),
                          F.to_json(F.struct(F.col("count"), F.col("word"))).alias("value"))


def start_word_count_relay(records: DataFrame, sink, checkpoint: str, *, trigger: dict | None = None,
                           console_rows: int = 20, partitions: int = 1):
    """Relay every token's new word count as a JSON message.

    Counts continue across micro-batches through a totals table kept next to
    the checkpoint (see :mod:`eventide.streaming.batched`). ``sink(batch,
    batch_id)`` sends a batch of ``(line_id, pos, value)`` messages on, for
    example with :func:`eventide.sources.kafka.write_topic` (unkeyed); each
    batch is also printed to the console.

    Words are counted in offset order. If the topic has several ``partitions``,
    they are counted in the order of :mod:`eventide.streaming.topics`, and
    messages also tell the partition of their line.
    """
    def both(rows: DataFrame, batch_id: int) -> None:
        messages = relay_messages(rows).persist()
        try:
            sink(messages, batch_id)
            if console_rows:
                messages.show(console_rows, truncate=False)
        finally:
            messages.unpersist()

    totals = {"key": "word", "state": f"{checkpoint}/totals", "sink": both}
    if partitions == 1:
        return start_item_counts(token_lists(topic_lines(records)), order="line_id", checkpoint=checkpoint, trigger=trigger, **totals)

    def placed_tokens(batch: DataFrame) -> DataFrame:
        lines = batch.select("at", "partition", F.col("offset").alias("line_id"), F.col("value").cast("string").alias("value"))
        return tokens(lines, keep=("at", "partition", "line_id")).withColumnRenamed("token", "word")

    step = totals_step(placed_tokens(records.withColumn("at", F.col("timestamp"))),
                       order=["at", "partition", "line_id", "pos"], value=None, out="count", balanced=True, **totals)
    return in_topic_order(records, lambda batch, batch_id: step(placed_tokens(batch), batch_id), checkpoint,
                          partitions=partitions, trigger=trigger)
