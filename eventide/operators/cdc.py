"""Change data capture: flatten binlog entries, encode and decode change
messages, and replay a change log into a replica table.

The replay is an aggregation, not a loop. Per key, in log order:

* the row is present when the last INSERT-or-DELETE is an INSERT (UPDATE never
  changes presence: an UPDATE of a missing key does nothing);
* its values are those of the last INSERT-or-UPDATE (an UPDATE before the last
  INSERT is overwritten by it; every UPDATE after it applies).

Both are filtered maxima of ``struct(position, ...)``, computed in one
``groupBy(key)`` with map-side partial aggregation, so a hot key costs one
partial row per task. The same maxima are the state of the streaming form:
merging two partial states is again a maximum, so batches may arrive in any
order, and replaying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_OPS_WITH_AFTER_IMAGE = ("INSERT", "UPDATE")
_BASE_INFO_SHAPE = r"^(.*)-([0-9]+)-([^-]*)-([0-9]+)-([^-]*)\z"
_INTEGER_SHAPE = r"^-?[0-9]+\z"


def distinct_entries(log: DataFrame, key: Sequence[str] = ("file", "offset")) -> DataFrame:
    """One copy of each entry delivered more than once (copies are identical)."""
    return log.dropDuplicates(list(key))


def flatten_entries(log: DataFrame) -> DataFrame:
    """One row per changed table row of each ROWDATA entry.

    ``image`` is the after image for INSERT and UPDATE, otherwise the before
    image, as the original array of ``(name, value, is_null)`` columns.
    """
    rows = log.filter(F.col("entry_type") == F.lit("ROWDATA")).select(
        "file", "offset", "db", "tbl", "op", "execute_ms",
        F.posexplode("rows").alias("row_index", "row"))
    image = F.when(F.col("op").isin(*ROW_OPS_WITH_AFTER_IMAGE), F.col("row.after")).otherwise(F.col("row.before"))
    return rows.select("file", "offset", F.col("row_index").cast("int"), "db", "tbl", "op", "execute_ms",
                       image.alias("columns"))


def image_map(columns: Column, nulls_as_null: bool = True) -> Column:
    """``MAP<STRING,STRING>`` of an image; ``is_null`` columns become null, or keep their stored text."""
    value = (lambda x: F.when(x["is_null"], F.lit(None).cast("string")).otherwise(x["value"])) \
        if nulls_as_null else (lambda x: x["value"])
    return F.map_from_entries(F.transform(columns, lambda x: F.struct(x["name"], value(x))))


def base_info(file: Column, offset: Column, db: Column, execute_ms: Column, op: Column) -> Column:
    """Message header ``file-offset-db-execute_ms-op``."""
    return F.concat_ws("-", file, offset.cast("string"), db, execute_ms.cast("string"), op)


def encode_message(flat: DataFrame) -> DataFrame:
    """Add ``value``: one flat JSON object of strings per changed row.

    It holds ``base_info`` and one field per image column (a null column keeps
    its stored, empty text). A source column named ``base_info`` takes the
    field's place, as a later write to the same JSON key does.
    """
    header = base_info(F.col("file"), F.col("offset"), F.col("db"), F.col("execute_ms"), F.col("op"))
    fields = image_map(F.col("columns"), nulls_as_null=False)
    has_own = F.exists(F.col("columns"), lambda x: x["name"] == F.lit("base_info"))
    head = F.when(has_own, F.create_map().cast("map<string,string>")).otherwise(
        F.create_map(F.lit("base_info"), header))
    return flat.withColumn("value", F.to_json(F.map_concat(head, fields)))


def strict_long(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_SHAPE), text.try_cast("long"))


def json_object(text: Column) -> Column:
    """``MAP<STRING,STRING>`` of a text that is one JSON object and nothing else; otherwise null.

    The parser stops after the first value, so the text is read once inside a
    list and once inside an object: what follows the value breaks one of them.
    """
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    inside = F.from_json(F.concat(F.lit('{"m":'), text, F.lit("}")), "m map<string,string>", strict)
    return F.when(F.size(listed) == 1, inside["m"])


def decode_messages(messages: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Decode JSON change messages into typed user change rows.

    Returns ``(changes, quarantine)``. A message goes to quarantine when it
    is not a JSON object, lacks a ``base_info`` of the form
    ``file-offset-db-execute_ms-op`` (split from the right, so the file name
    may hold dashes; both numbers must fit in 64 bits), or has no integer
    ``userId``. The other columns of
    ``messages`` are kept on both sides.
    """
    parsed = messages.withColumn("__m", json_object(F.col(value)))
    info = F.col("__m")["base_info"]
    parts = [F.regexp_extract(info, _BASE_INFO_SHAPE, i) for i in range(1, 6)]
    numbers = parts[1].try_cast("long").isNotNull() & parts[3].try_cast("long").isNotNull()
    staged = parsed.withColumn("__ok", F.coalesce(info.rlike(_BASE_INFO_SHAPE) & numbers, F.lit(False))) \
        .withColumn("__uid", strict_long(F.col("__m")["userId"]))
    good = staged.filter(F.col("__ok") & F.col("__uid").isNotNull())
    changes = good.select(
        *[c for c in messages.columns if c != value],
        parts[0].alias("file"), parts[1].try_cast("long").alias("log_offset"), parts[2].alias("db"),
        parts[3].try_cast("long").alias("execute_ms"), parts[4].alias("op"),
        F.col("__uid").alias("user_id"), F.col("__m")["userName"].alias("user_name"),
        strict_long(F.col("__m")["userAge"]).try_cast("int").alias("user_age"))
    quarantine = staged.filter(~(F.col("__ok") & F.col("__uid").isNotNull())).drop("__m", "__ok", "__uid")
    return changes, quarantine


def replica_state(changes: DataFrame, *, key: str, position: Sequence[str], values: Sequence[str],
                  op: str = "op") -> DataFrame:
    """Per key: ``presence`` = latest INSERT/DELETE and ``latest`` = latest
    INSERT/UPDATE, each a ``struct(pos, ...)`` maximum over ``position``."""
    pos = F.struct(*[F.col(c) for c in position])
    is_presence = F.col(op).isin("INSERT", "DELETE")
    is_value = F.col(op).isin("INSERT", "UPDATE")
    return changes.groupBy(key).agg(
        F.max(F.when(is_presence, F.struct(pos.alias("pos"), F.col(op).alias("op")))).alias("presence"),
        F.max(F.when(is_value, F.struct(pos.alias("pos"), *[F.col(v) for v in values]))).alias("latest"))


def newest_messages(changes: DataFrame, *, key: str, log: Sequence[str], sent: Sequence[str], text: str,
                    values: Sequence[str], op: str = "op") -> DataFrame:
    """What a replica must remember of change messages, some of which were sent more than once.

    Per key, once for its presence (INSERT, DELETE) and once for its values
    (INSERT, UPDATE), these are the messages at the highest ``log`` position: one
    per distinct ``text``, with its earliest ``sent`` position. The result of
    several batches, put together, may go through here again; order, repeats
    and the time between copies don't matter.
    """
    sides = F.expr(f"""filter(array(IF({op} IN ('INSERT', 'DELETE'), 'presence', NULL),
                                    IF({op} IN ('INSERT', 'UPDATE'), 'values', NULL)), s -> s IS NOT NULL)""")
    side = F.col("side") if "side" in changes.columns else F.explode(sides).alias("side")
    rows = changes.select(key, side, F.struct(*log).alias("at"), text, F.struct(*sent, op, *values).alias("message"))
    top = rows.groupBy(key, "side").agg(F.max("at").alias("at"))
    kept = rows.join(top, [key, "side", "at"]).groupBy(key, "side", "at", text).agg(F.min("message").alias("message"))
    return kept.select(key, "side", "at.*", text, "message.*")


def messages_state(newest: DataFrame, *, key: str, sent: Sequence[str], values: Sequence[str],
                   op: str = "op") -> DataFrame:
    """The state (see :func:`replica_state`) that follows from the newest messages: the last one sent decides."""
    pos = F.struct(*sent)
    return newest.groupBy(key).agg(
        F.max(F.when(F.col("side") == "presence", F.struct(pos.alias("pos"), F.col(op).alias("op")))).alias("presence"),
        F.max(F.when(F.col("side") == "values", F.struct(pos.alias("pos"), *values))).alias("latest"))


def merge_states(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Combine two replica states; associative, commutative and idempotent."""
    both = a.unionByName(b)
    return both.groupBy(key).agg(F.max("presence").alias("presence"), F.max("latest").alias("latest"))


def replica_rows(state: DataFrame, *, key: str, values: Sequence[str]) -> DataFrame:
    """The replica: keys whose latest presence change is an INSERT, with their latest values."""
    alive = state.filter(F.col("presence.op") == F.lit("INSERT"))
    return alive.select(key, *[F.col(f"latest.{v}").alias(v) for v in values])


def merge_rows(state: DataFrame, *, key: str, values: Sequence[str]) -> DataFrame:
    """Rows for a database ``MERGE`` from replica state: ``upsert`` with the
    latest values for a present key, ``delete`` for a removed one. Keys that
    were only ever updated are left out. Each row states the key's whole
    current value, so merging the same batch twice changes nothing."""
    op = (F.when(F.col("presence.op") == F.lit("INSERT"), F.lit("upsert"))
          .when(F.col("presence.op") == F.lit("DELETE"), F.lit("delete")))
    rows = state.select(key, *[F.col(f"latest.{v}").alias(v) for v in values], op.alias("op"))
    return rows.filter(F.col("op").isNotNull())


def apply_changes(changes: DataFrame, *, key: str, position: Sequence[str], values: Sequence[str],
                  op: str = "op") -> DataFrame:
    """The replica table after replaying ``changes`` in ``position`` order."""
    state = replica_state(changes, key=key, position=position, values=values, op=op)
    return replica_rows(state, key=key, values=values)
