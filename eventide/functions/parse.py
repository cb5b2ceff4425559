"""Parsing raw delimited lines and event-time text into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_tokens

# Event time text: exactly yyyy-MM-dd HH:mm:ss, read as UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_INTEGER_SHAPE = r"^-?[0-9]+\z"


def delimited_fields(line: Column, delimiter: str = ",") -> Column:
    """Fields of ``line``, trailing empty fields dropped (no quoting)."""
    return split_tokens(line, delimiter)


def field(fields: Column, index: int) -> Column:
    """1-based field, null when absent."""
    return F.get(fields, index - 1)


def strict_int(text: Column) -> Column:
    """An INT when ``text`` is digits with an optional leading minus and fits in 32 bits."""
    return F.when(text.rlike(_INTEGER_SHAPE), text.try_cast("int"))


def event_time_ms(text: Column, default_ms: int = 0) -> Column:
    """Epoch milliseconds of ``text`` in exactly ``yyyy-MM-dd HH:mm:ss`` (UTC); otherwise ``default_ms``."""
    # An explicit UTC offset makes the result independent of the session time zone.
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(EVENT_TIME_FORMAT + "X"))
    ok = text.rlike(_EVENT_TIME_SHAPE) & parsed.isNotNull()
    return F.when(ok, F.unix_millis(parsed)).otherwise(F.lit(default_ms).cast("long"))


def epoch_ms_text(text: Column, default_ms: int = 0) -> Column:
    """Epoch milliseconds written as integer text; otherwise ``default_ms``."""
    value = F.when(text.rlike(_INTEGER_SHAPE), text.try_cast("long"))
    return F.coalesce(value, F.lit(default_ms).cast("long"))


def parse_volume_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split raw ``id,type,volume[,date]`` lines into typed events and a quarantine.

    A line parses when its third field is a 32-bit integer written as digits
    with an optional minus. ``event_ms`` is the fourth field as event time, or
    0 when missing or not a real time in exactly that form. Extra fields are
    ignored. Returns ``(events, quarantine)``; both keep the other columns of
    ``lines``, and the quarantine keeps the raw line.
    """
    fields = delimited_fields(F.col(line_col))
    staged = lines.withColumn("__f", fields).withColumn("__vol", strict_int(field(F.col("__f"), 3)))
    events = (staged.filter(F.col("__vol").isNotNull())
              .withColumn("event_id", field(F.col("__f"), 1))
              .withColumn("type", field(F.col("__f"), 2))
              .withColumn("volume", F.col("__vol"))
              .withColumn("event_ms", event_time_ms(field(F.col("__f"), 4)))
              .drop("__f", "__vol"))
    quarantine = staged.filter(F.col("__vol").isNull()).drop("__f", "__vol")
    return events, quarantine
