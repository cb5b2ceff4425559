"""Small helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

# Bytes of words are digits, letters and everything outside ASCII. All other
# ASCII bytes become spaces, and A-Z become lower case.
_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256))

# The largest table, in rows, that a join here sends to every executor.
BROADCAST_ROWS = 500_000

# Rows that Spark passes to a Python function at once while a table is saved.
BATCH_ROWS = 1_000


def words(text: bytes | None) -> list[bytes]:
    """The lower-case words of a UTF-8 text; none for null."""
    return text.translate(_WORD_BYTES).split() if text else []


def text_bytes(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that they are computed once.

    Python functions in ``df`` get at most BATCH_ROWS rows at a time, since a
    task holds a batch of whole texts several times.
    """
    checkpoint_root(df.sparkSession)
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(name)
    if not 0 < int(before) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    try:
        return df.checkpoint()
    finally:
        conf.set(name, before)


def join_saved(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a saved table of few columns; it is broadcast only while its counted rows are within BROADCAST_ROWS."""
    if right.count() <= BROADCAST_ROWS:
        right = F.broadcast(right)
    return left.join(right, on, how)
