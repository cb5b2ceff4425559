"""Per-record stateful stream operators built on ``applyInPandasWithState``.

A streaming aggregation emits one row per key per micro-batch. Jobs that must
emit for *every* record (a running sum, each token's new word count, a count
window that fires every n values) keep their own per-key state instead. Each
call receives one key's rows of one micro-batch (bounded by the trigger size,
for example ``maxFilesPerTrigger`` or ``maxOffsetsPerTrigger``), sorts them by
the order column, continues from the stored state and stores the new state.
Spark checkpoints that state with the query, so a restart resumes exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType


def _sorted(pdfs: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(list(order), kind="stable")


def running_total(df: DataFrame, *, key: str, order: Sequence[str], value: str | None,
                  out: str, keep: Sequence[str]) -> DataFrame:
    """Per-record running sum of ``value`` per ``key`` (a count when ``value`` is None).

    Output: ``keep`` columns and ``out`` (64-bit). Works on streams; on a batch
    DataFrame use :func:`eventide.operators.ordered.running` instead.
    """
    fields = [df.schema[c] for c in keep]
    out_schema = StructType([StructField(f.name, f.dataType, True) for f in fields]
                            + [StructField(out, LongType(), True)])
    state_schema = StructType([StructField("total", LongType(), False)])
    order = list(order)
    keep = list(keep)

    def step(_key, pdfs, state: GroupState):
        rows = _sorted(pdfs, order)
        if rows.empty:
            return
        start = state.get[0] if state.exists else 0
        inc = pd.Series(1, index=rows.index, dtype="int64") if value is None \
            else rows[value].astype("int64")
        totals = inc.cumsum() + start
        state.update((int(totals.iloc[-1]),))
        result = rows[keep].copy()
        result[out] = totals.astype("int64")
        yield result

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
