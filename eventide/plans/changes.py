"""Change-data-capture jobs: binlog entries → JSON messages → user replica.

``change_log`` holds decoded binlog entries; ``change_messages`` holds JSON
change messages as read from a topic. Both may deliver an item twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.cdc import (
    apply_changes, decode_messages, distinct_entries, encode_message, flatten_entries, image_map,
    messages_state, newest_messages, replica_rows,
)
from eventide.session import work_dir
from eventide.sources.kafka import as_records
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import AVAILABLE_NOW, await_done, write_batch

USER_TABLE = "user_profile"
USER_VALUES = ("user_name", "user_age")


def row_changes(log: DataFrame) -> DataFrame:
    """Typed change rows of a change log, one per changed table row."""
    return flatten_entries(distinct_entries(log))


def binlog_row_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed change row per changed table row, each entry counted once."""
    flat = row_changes(read_table(spark, base_dir, "change_log"))
    return flat.select("file", "offset", "row_index", "db", "tbl", "op", "execute_ms",
                       image_map(F.col("columns")).alias("image"))


BINLOG_ROW_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT ON (file, "offset") * FROM change_log WHERE entry_type = 'ROWDATA'),
r AS (SELECT file, "offset", db, tbl, op, execute_ms, unnest(rows) AS row,
             unnest(generate_series(0, len(rows) - 1)) AS row_index FROM e)
SELECT file, "offset", CAST(row_index AS INTEGER) AS row_index, db, tbl, op, execute_ms,
       map_from_entries(list_transform(CASE WHEN op IN ('INSERT', 'UPDATE') THEN row.after ELSE row.before END,
                        lambda x: {'k': x.name, 'v': CASE WHEN x.is_null THEN NULL ELSE x.value END})) AS image
FROM r
"""


def change_messages_of(log: DataFrame) -> DataFrame:
    """JSON messages for a change log, with their log position."""
    return encode_message(row_changes(log)).select("file", "offset", "row_index", "value")


def send_messages(messages: DataFrame, path: str) -> None:
    """Send messages as unkeyed topic records, sorted by log position within each task.

    ``path`` is a folder of topic records; with a broker, the same records go
    to :func:`eventide.sources.kafka.write_topic`. A consumer orders them by
    the log position inside each message, since unkeyed records carry no order
    of their own across topic partitions.
    """
    ordered = messages.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset", "row_index")
    as_records(ordered, F.col("value"), keep=("file", "offset", "row_index")).write.parquet(path)


def binlog_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat JSON change messages, one per changed row, sent unkeyed to a topic in log order.

    Returns the sent messages with their log position.
    """
    messages = change_messages_of(read_table(spark, base_dir, "change_log"))
    topic = work_dir(spark, "change_topic")
    send_messages(messages, topic)
    return spark.read.parquet(topic).select("file", "offset", "row_index", "value")


# Messages compare as JSON objects: the image's fields, with base_info unless
# the image has its own column of that name.
BINLOG_TO_TOPIC_SQL = """
WITH e AS (SELECT DISTINCT ON (file, "offset") * FROM change_log WHERE entry_type = 'ROWDATA'),
r AS (SELECT file, "offset", db, op, execute_ms, unnest(rows) AS row,
             unnest(generate_series(0, len(rows) - 1)) AS row_index FROM e),
img AS (SELECT *, CASE WHEN op IN ('INSERT', 'UPDATE') THEN row.after ELSE row.before END AS cols FROM r)
SELECT file, "offset", CAST(row_index AS INTEGER) AS row_index,
       json_merge_patch(json_object('base_info', concat_ws('-', file, "offset", db, execute_ms, op)),
                        to_json(map_from_entries(list_transform(cols, lambda x: {'k': x.name, 'v': x.value}))))
         AS value
FROM img
"""


def change_message_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed change rows from JSON messages; undecodable messages go to a quarantine table."""
    messages = read_table(spark, base_dir, "change_messages").select("kafka_partition", "kafka_offset", "value")
    changes, quarantine = decode_messages(messages)
    quarantine.write.mode("overwrite").parquet(work_dir(spark, "change_quarantine"))
    return changes.select("kafka_partition", "kafka_offset", "file", "log_offset", "db", "execute_ms", "op",
                          "user_id", "user_name", "user_age")


CHANGE_MESSAGE_DECODE_SQL = """
WITH m AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM change_messages
), f AS (
  SELECT kafka_partition, kafka_offset, j ->> 'base_info' AS bi, j ->> 'userId' AS uid,
         j ->> 'userName' AS user_name, j ->> 'userAge' AS age
  FROM m WHERE j IS NOT NULL
)
SELECT kafka_partition, kafka_offset,
       regexp_extract(bi, '^(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)$', 1) AS file,
       CAST(regexp_extract(bi, '^(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)$', 2) AS BIGINT) AS log_offset,
       regexp_extract(bi, '^(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)$', 3) AS db,
       CAST(regexp_extract(bi, '^(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)$', 4) AS BIGINT) AS execute_ms,
       regexp_extract(bi, '^(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)$', 5) AS op,
       TRY_CAST(uid AS BIGINT) AS user_id, user_name,
       CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS user_age
FROM f
WHERE regexp_full_match(bi, '(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)')
  AND regexp_full_match(uid, '-?[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
"""

# Changes apply in log order; between messages at one log position the topic's order decides.
LOG_POSITION = ("file", "log_offset")
SENT_POSITION = ("kafka_ts", "kafka_partition", "kafka_offset")


def newest_changes(messages: DataFrame) -> DataFrame:
    """Decode messages and keep what the user replica must remember of them."""
    changes, _ = decode_messages(messages.withColumn("text", F.col("value")))
    return newest_messages(changes, key="user_id", log=LOG_POSITION, sent=SENT_POSITION, text="text", values=USER_VALUES)


def replica_of(newest: DataFrame) -> DataFrame:
    """The user replica from the remembered changes of any number of batches."""
    merged = newest_messages(newest, key="user_id", log=LOG_POSITION, sent=SENT_POSITION, text="text", values=USER_VALUES)
    state = messages_state(merged, key="user_id", sent=SENT_POSITION, values=USER_VALUES)
    return replica_rows(state, key="user_id", values=USER_VALUES)


def replicate_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user replica after applying every change message, in one batch."""
    return replica_of(newest_changes(read_table(spark, base_dir, "change_messages")))


def start_replication(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Streaming replication: each micro-batch writes what must be remembered of its changes to ``path``.

    :func:`replica_of` over ``path`` is the replica. Batches can be put together
    in any order and a replayed one replaces itself, so topic partitions may lag
    behind each other, and messages be sent again, by any time. For a database
    replica, turn the state of the users in a batch into
    :func:`eventide.operators.cdc.merge_rows` and pass them to
    :func:`eventide.sources.jdbc.apply_batch`, which merges them in one
    transaction.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(newest_changes(batch), batch_id, path)

    return (messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def replicate_user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume the change messages as a stream and maintain the user replica."""
    root = work_dir(spark, "user_replica")
    messages = stream_table(spark, base_dir, "change_messages")
    await_done(start_replication(messages, f"{root}/changes", f"{root}/checkpoint"))
    return replica_of(spark.read.parquet(f"{root}/changes"))


def _replica_sql(changes_cte: str, position: str) -> str:
    return changes_cte + f""",
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY {position}) AS p FROM changes
), presence AS (
  SELECT user_id, arg_max(op, p) AS op FROM ranked WHERE op IN ('INSERT', 'DELETE') GROUP BY user_id
), latest AS (
  SELECT user_id, arg_max_null(user_name, p) AS user_name, arg_max_null(user_age, p) AS user_age
  FROM ranked WHERE op IN ('INSERT', 'UPDATE') GROUP BY user_id
)
SELECT l.user_id, l.user_name, l.user_age
FROM latest l JOIN presence s ON s.user_id = l.user_id WHERE s.op = 'INSERT'
"""


REPLICATE_USER_CHANGES_SQL = _replica_sql("""
WITH msgs AS (
  SELECT DISTINCT ON (value) kafka_partition, kafka_offset, kafka_ts, value
  FROM change_messages ORDER BY value, kafka_ts, kafka_partition, kafka_offset
), m AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM msgs
), f AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, j ->> 'base_info' AS bi, j ->> 'userId' AS uid,
         j ->> 'userName' AS user_name, j ->> 'userAge' AS age
  FROM m WHERE j IS NOT NULL
), changes AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         regexp_extract(bi, '^(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)$', 1) AS file,
         CAST(regexp_extract(bi, '^(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)$', 2) AS BIGINT) AS log_offset,
         regexp_extract(bi, '^(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)$', 5) AS op,
         TRY_CAST(uid AS BIGINT) AS user_id, user_name,
         CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS user_age
  FROM f
  WHERE regexp_full_match(bi, '(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)')
    AND regexp_full_match(uid, '-?[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
)""", "file, log_offset, kafka_ts, kafka_partition, kafka_offset")


def user_messages(log: DataFrame) -> DataFrame:
    """JSON messages for the user changes of a log."""
    return change_messages_of(log.filter(F.col("tbl") == F.lit(USER_TABLE)))


def decoded_in_log_order(messages: DataFrame) -> DataFrame:
    """User changes decoded from messages, with the log position that each was sent with."""
    decoded, _ = decode_messages(messages.withColumnRenamed("file", "msg_file"))
    return decoded.drop("file").withColumnRenamed("msg_file", "file")


def binlog_replica_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user replica built from binlog entries through messages on a topic to applied changes."""
    topic = work_dir(spark, "user_topic")
    send_messages(user_messages(read_table(spark, base_dir, "change_log")), topic)
    changes = decoded_in_log_order(spark.read.parquet(topic).select("file", "offset", "row_index", "value"))
    replica = apply_changes(changes, key="user_id", position=("file", "offset", "row_index"), values=USER_VALUES)
    return replica.select("user_id", "user_name", F.col("user_age").cast("int"))


BINLOG_REPLICA_END_TO_END_SQL = _replica_sql("""
WITH e AS (SELECT DISTINCT ON (file, "offset") * FROM change_log
           WHERE entry_type = 'ROWDATA' AND tbl = 'user_profile'),
r AS (SELECT file, "offset", op, unnest(rows) AS row, unnest(generate_series(0, len(rows) - 1)) AS row_index FROM e),
img AS (SELECT file, "offset", row_index, op,
               CASE WHEN op IN ('INSERT', 'UPDATE') THEN row.after ELSE row.before END AS cols FROM r),
cells AS (
  SELECT file, "offset", row_index, op,
         list_filter(cols, lambda x: x.name = 'userId')[1].value AS uid,
         list_filter(cols, lambda x: x.name = 'userName')[1].value AS user_name,
         list_filter(cols, lambda x: x.name = 'userAge')[1].value AS age
  FROM img
), changes AS (
  SELECT file, "offset", row_index, op, TRY_CAST(uid AS BIGINT) AS user_id, user_name,
         CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS user_age
  FROM cells WHERE regexp_full_match(uid, '-?[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
)""", 'file, "offset", row_index')
